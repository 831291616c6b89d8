"""Column expressions that read HTML text without a parser.

Pages are scanned with one regular-expression pass per page in the JVM. The
pass matches comments, script elements and anchor start tags from left to
right, so a tag inside a comment or inside a script is consumed by the outer
match and never counted. This tolerates the unclosed tags that crawled pages
contain, which an XML parser rejects. Known limit: a comment that is never
closed does not hide what follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An attribute list that may hold quoted values containing ">".
# Possessive, so that a tag of any length is read without backtracking.
_ATTRS = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""

# Ends a tag name: names may go on with hyphens and colons, as in <a-card>.
_NAME_END = r"(?=[\s/>])"

COMMENT = r"<!--.*?-->"
SCRIPT_ELEMENT = r"<script" + _NAME_END + _ATTRS + r">.*?</script\s*>"
ANCHOR_TAG = r"<a" + _NAME_END + _ATTRS + r">"

# Comments and script elements, in document order.
SCRIPT_TOKENS = "(?is)" + COMMENT + "|" + SCRIPT_ELEMENT
# Comments, script elements and anchor start tags, in document order.
LINK_TOKENS = "(?is)" + COMMENT + "|" + SCRIPT_ELEMENT + "|" + ANCHOR_TAG
# The text between the start tag and the closing tag of one script element.
SCRIPT_BODY = r"(?is)^<script" + _NAME_END + _ATTRS + r">(.*)</script\s*>$"
# One attribute of a start tag: name and optional raw value.
ATTRIBUTE = r"""(?s)\s([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?"""


def scripts(html: Column) -> Column:
    """Array of the text of every script element outside comments, in order."""
    tokens = F.regexp_extract_all(html, F.lit(SCRIPT_TOKENS), 0)
    elements = F.filter(tokens, lambda t: ~t.startswith("<!--"))
    return F.transform(elements, lambda t: F.regexp_extract(t, SCRIPT_BODY, 1))


def script_at(html: Column, index: int = 11) -> Column:
    """Text of the script element at a 0-based position; null when there are fewer."""
    return F.get(scripts(html), F.lit(index))


def decode_entities(value: Column) -> Column:
    """Decode the five markup entities that may appear in an attribute value.

    ``&amp;`` is decoded last so that ``&amp;lt;`` becomes ``&lt;``.
    """
    out = value
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def anchor_hrefs(html: Column) -> Column:
    """Array of the href values of all anchors outside comments and scripts.

    Anchors without an href attribute are left out, so the array index is the
    position among anchors that carry one. Attribute names are matched without
    regard to case; the first href attribute of a tag wins. Quotes around the
    value are removed and markup entities decoded; nothing else changes.
    """
    tokens = F.regexp_extract_all(html, F.lit(LINK_TOKENS), 0)
    anchors = F.filter(tokens, lambda t: F.lower(F.substring(t, 1, 2)) == "<a")

    def raw_href(tag: Column) -> Column:
        names = F.transform(F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 1), F.lower)
        pos = F.array_position(names, "href").cast("int")
        values = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 2)
        return F.when(pos > 0, F.element_at(values, pos))

    def unquote(raw: Column) -> Column:
        quoted = raw.startswith('"') | raw.startswith("'")
        return decode_entities(
            F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)
        )

    raws = F.filter(F.transform(anchors, raw_href), lambda r: r.isNotNull())
    return F.transform(raws, unquote)
