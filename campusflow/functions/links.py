"""Resolving listing hrefs into absolute course URLs, with column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
#: Scheme and host of a URL.
_ROOT = rf"({_SCHEME})?(//[^/?#]*)?"
#: What a host with a bracket must look like: an IP address in brackets, maybe with user and port.
_BRACKETED = r"^//([^@\[\]]*@)?\[[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\](:[0-9]*)?$"


def _without_dots(path: Column) -> Column:
    """Remove the segments '.' and '..' from an absolute path, and with each '..' the one before it."""
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return F.when(segment == "..", parent).when(segment == ".", kept) \
            .otherwise(F.concat(kept, F.array(segment)))

    segments = F.split(F.substr(path, F.lit(2)), "/")
    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    # A path that ends in a dot segment names a folder, so it keeps its last slash.
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), folder)).otherwise(path)


def resolve_link(base_url: Column, href: Column) -> Column:
    """Struct (url, ok): href resolved against base_url as in RFC 3986; NULL or '' gives the base.

    An href with a scheme is kept exactly. Nothing is encoded or changed in case. A malformed
    host, or no base, gives (NULL, false).
    """
    href = F.coalesce(href, F.lit(""))
    root = F.regexp_extract(base_url, _ROOT, 0)
    base_path = F.regexp_extract(F.substr(base_url, F.length(root) + 1), r"^[^?#]*", 0)
    path = F.regexp_extract(href, r"^[^?#]*", 0)
    rest = F.substr(href, F.length(path) + 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(base_path, r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    url = (
        F.when(href == "", base_url)
        .when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(F.regexp_extract(base_url, _SCHEME, 0), href))
        .when(href.startswith("#"), F.concat(F.regexp_extract(base_url, r"^[^#]*", 0), href))
        .when(href.startswith("?"), F.concat(root, base_path, href))
        .when(href.startswith("/"), F.concat(root, _without_dots(path), rest))
        .otherwise(F.concat(root, _without_dots(F.concat(folder, path)), rest))
    )
    host = F.regexp_extract(href, _ROOT, 2)
    ok = base_url.isNotNull() & (~host.rlike(r"[\[\]]") | host.rlike(_BRACKETED))
    return F.struct(F.when(ok, url).alias("url"), ok.alias("ok"))
