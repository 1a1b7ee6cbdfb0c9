"""URL parts and canonical form as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme, host without user, port, path and query of an absolute URL.
PARTS = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"


def host(url: Column) -> Column:
    """Lower-case host without a final dot; empty if the URL has none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, PARTS, 2)), r"\.$", "")


def path(url: Column) -> Column:
    return F.regexp_extract(url, PARTS, 4)


def canonical(url: Column) -> Column:
    """One spelling for URLs that name the same resource.

    Scheme and host in lower case, no user, default port or fragment, an empty path as /, query
    parameters in order. Text that is no absolute URL is returned trimmed.
    """
    part = lambda n: F.regexp_extract(url, PARTS, n)
    scheme = F.lower(part(1))
    usual = part(3).isin("", "80", "443") & ((part(3) == "") | (scheme == F.when(part(3) == "80", "http").otherwise("https")))
    query = F.array_join(F.array_sort(F.split(part(5), "&")), "&")
    made = F.concat(
        scheme, F.lit("://"), host(url), F.when(usual, "").otherwise(F.concat(F.lit(":"), part(3))),
        F.when(part(4) == "", "/").otherwise(part(4)), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)),
    )
    return F.when(scheme == "", F.trim(url)).otherwise(made)
