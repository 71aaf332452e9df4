"""IPv4 and IPv6 addresses in any spelling as hexadecimal digits, and networks as text.

An address is 8 digits (IPv4) or 32 digits (IPv6), so a network whose length is a
multiple of four bits is a prefix of the digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_NUMBER}(?:\.{_NUMBER}){{3}}"
IPV4_DIGITS = 8
IPV6_DIGITS = 32
_MAPPED = "0" * 20 + "ffff"  # IPv6 addresses that stand for IPv4 ones


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _ipv4_digits(text: Column) -> Column:
    return F.array_join(F.transform(F.split(text, r"\."), lambda part: F.lpad(
        F.lower(F.conv(part, 10, 16)), 2, "0")), "")


def _with_hexadecimal_end(text: Column) -> Column:
    """An IPv6 address whose last 32 bits may be written as IPv4, in groups only."""
    ended = _let(_ipv4_digits(F.substring_index(text, ":", -1)), lambda last: F.concat(
        F.regexp_extract(text, r"\A(.*:)", 1), F.substring(last, 1, 4), F.lit(":"), F.substring(last, 5, 4)))
    return F.when(text.rlike(rf"\A[0-9a-f:]*:{_IPV4}\z"), ended).otherwise(text)


def _groups(sides: Column) -> Column:
    """The eight groups of an IPv6 address, from its text before and after ``::``."""
    def of(side: Column) -> Column:
        return F.when(side == "", F.array().cast("array<string>")).otherwise(F.split(side, ":"))

    def whole(parts: Column) -> Column:
        return _let(8 - F.size(parts[0]) - F.size(parts[1]), lambda missing: F.when(
            F.when(F.size(sides) == 1, missing == 0).otherwise((F.size(sides) == 2) & (missing > 0)),
            F.concat(parts[0], F.array_repeat(F.lit("0"), missing.cast("int")), parts[1])))

    return _let(F.array(of(sides[0]), of(F.coalesce(F.get(sides, F.lit(1)), F.lit("")))), whole)


def _ipv6_digits(text: Column) -> Column:
    digits = _let(_let(F.split(_with_hexadecimal_end(text), "::"), _groups), lambda groups: F.when(
        F.forall(groups, lambda group: group.rlike(r"\A[0-9a-f]{1,4}\z")),
        F.array_join(F.transform(groups, lambda group: F.lpad(group, 4, "0")), "")))
    return _let(digits, lambda found: F.when(
        found.startswith(_MAPPED), F.substring(found, 25, 8)).otherwise(found))


def address_digits(text: Column) -> Column:
    """Lower-case digits of an address; null for text that is none.

    Spaces around the address don't count.  IPv6 may leave out leading zeros
    and one run of zero groups, and may end on an IPv4 address.  IPv4-mapped
    addresses become IPv4.
    """
    return _let(F.lower(F.trim(text)), lambda own: F.when(
        own.rlike(rf"\A{_IPV4}\z"), _ipv4_digits(own)).when(own.contains(":"), _ipv6_digits(own)))


def _ipv4_text(digits: Column) -> Column:
    return F.concat_ws(".", *[F.conv(F.substring(digits, at, 2), 16, 10) for at in (1, 3, 5, 7)])


def _shortest(groups: Column) -> Column:
    """IPv6 groups without the longest run of two or more zero groups, the first of equal ones."""
    out = groups
    for run in range(2, 9):
        pattern = rf"\A(.*?)(?:\A|:)0(?::0){{{run - 1}}}(?::(.*))?\z"
        out = F.when(groups.rlike(pattern), F.concat(
            F.regexp_extract(groups, pattern, 1), F.lit("::"), F.regexp_extract(groups, pattern, 2))
        ).otherwise(out)
    return out


def network_text(prefix: Column, is_ipv6: Column) -> Column:
    """A prefix of digits as its lowest address and length, IPv6 in its shortest form."""
    full = F.rpad(prefix, IPV6_DIGITS, "0")
    groups = F.concat_ws(":", *[F.regexp_replace(F.substring(full, at, 4), r"\A0{1,3}", "")
                                for at in range(1, IPV6_DIGITS, 4)])
    address = F.when(is_ipv6, _let(groups, _shortest)).otherwise(
        _ipv4_text(F.rpad(prefix, IPV4_DIGITS, "0")))
    return F.concat(address, F.lit("/"), (4 * F.length(prefix)).cast("string"))
