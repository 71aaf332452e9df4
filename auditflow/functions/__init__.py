"""Column expressions shared by batch and streaming jobs.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from auditflow.functions.routes import (
    HANDLED_ROUTES, is_failed_login, is_handled, is_login_route, is_valid)
