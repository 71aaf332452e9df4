"""Route matching of the service.

The service has exactly three routes.  A request reaches a handler only when
its method and path equal one of these pairs byte for byte: no case folding,
trimming, percent-decoding or trailing-slash tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The (method, path) pairs the service handles.
HANDLED_ROUTES = (
    ("GET", "/healthcheck"),
    ("POST", "/register"),
    ("POST", "/login"),
)

ROUTE_PATHS = tuple(path for _, path in HANDLED_ROUTES)


def is_valid(ts: str = "ts", method: str = "method", path: str = "path") -> Column:
    """A request row is usable when its time, method and path are all set."""
    return F.col(ts).isNotNull() & F.col(method).isNotNull() & F.col(path).isNotNull()


def is_handled(method: str = "method", path: str = "path") -> Column:
    """True when (method, path) is exactly one of the three routes.

    Written as an OR of equalities so that Catalyst can push it into the
    Parquet scan as a filter on ``method`` and ``path``.
    """
    m, p = F.col(method), F.col(path)
    cond = None
    for route_method, route_path in HANDLED_ROUTES:
        one = (m == F.lit(route_method)) & (p == F.lit(route_path))
        cond = one if cond is None else (cond | one)
    return cond


def is_login_route(method: str = "method", path: str = "path") -> Column:
    """True for ``POST /login`` exactly."""
    return (F.col(method) == F.lit("POST")) & (F.col(path) == F.lit("/login"))


def is_failed_login(method: str = "method", path: str = "path",
                    client_ip: str = "client_ip") -> Column:
    """A login fails whenever the handler gets as far as reading the client.

    The handler never checks credentials, so every ``POST /login`` fails,
    except when the client address is missing: then the handler raises
    before it records the failure.
    """
    return is_login_route(method, path) & F.col(client_ip).isNotNull()
