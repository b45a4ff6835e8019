"""Column expressions for parsing URLs and for extracting and resolving canonical and meta refresh links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankfolio.llm.text import let, lower_ascii, null_to_empty

# Capture the host, path and query of an absolute URL, and the path and query of a relative one.
_ABSOLUTE_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RELATIVE_URL_PATTERN = r"^([^?#]*)([^#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Capture link and meta tags. Comments and scripts are matched only to skip their contents.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_TARGET_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def _url_struct(host: Column, path: Column, query: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"), query.alias("query"))


def parse_url(url: Column | str) -> Column:
    """Parse a URL into ``host`` (ASCII-lowercased), ``path`` and ``query``. All are empty if it is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(null_to_empty(url), _ABSOLUTE_URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return _url_struct(lower_ascii(host), path, query)


def url_key(parsed_url: Column) -> Column:
    """Build a normalized key for a parsed URL, ignoring scheme and fragment. The key is null if there is no host."""
    path = F.when(parsed_url["path"] == "", "/").otherwise(parsed_url["path"])
    return F.when(
        parsed_url["host"] != "",
        F.concat(parsed_url["host"], path, parsed_url["query"]),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve_link(base: Column, link: Column) -> Column:
    """Resolve a link against the parsed URL ``base`` and return a parsed URL. Links like ``mailto:`` have no host."""
    path = F.regexp_extract(link, _RELATIVE_URL_PATTERN, 1)
    query = F.regexp_extract(link, _RELATIVE_URL_PATTERN, 2)
    base_dir = F.regexp_replace(base["path"], r"/[^/]*\z", "")
    full_path = F.when(path.startswith("/"), path).otherwise(
        F.concat_ws("/", base_dir, path)
    )
    return (
        F.when(link.rlike(f"{_SCHEME_PATTERN}//"), parse_url(link))
        .when(link.isNull() | link.rlike(_SCHEME_PATTERN), parse_url(F.lit("")))
        .when(link.startswith("//"), parse_url(F.concat(F.lit(":"), link)))
        .when(
            path != "",
            _url_struct(base["host"], let(full_path, _remove_dot_segments), query),
        )
        .otherwise(
            _url_struct(
                base["host"],
                base["path"],
                F.when(query != "", query).otherwise(base["query"]),
            )
        )
    )


def extract_alias_links(html: Column | str) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        target = F.concat(
            F.regexp_extract(tag, _CANONICAL_TARGET_PATTERN, 1),
            F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return F.replace(target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(null_to_empty(html), F.lit(_HEAD_TAG_PATTERN), 1),
            extract_target,
        ),
        "",
    )
