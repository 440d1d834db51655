"""Extract a link from possibly malformed HTML with a single regex pass in the JVM.

The patterns use possessive quantifiers to avoid backtracking and deep recursion on long pages.
"""

import html
import html.entities
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from filingworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE}|(?!\s*+=))"
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+>"
_HREF_PREFIX = r"href\s*+=\s*+"
_ATTRIBUTES_BEFORE_HREF = rf"(?:[\s/]++|(?!{_HREF_PREFIX}){_ATTRIBUTE})*+"

# Matches text, comments, end tags, declarations and stray angle brackets.
_NOT_A_START_TAG = r"(?>[^<]++|<!--(?:-?>|.*?(?:--!?>|\z))|<[/!?][^>]*+>?|<(?![a-z]))"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{name}{_TAG_NAME_END}{_REST_OF_TAG}(?<!/>).*?(?=</{name}{_TAG_NAME_END}|\z)"
    for name in ("script", "style")
)
_ANY_TOKEN = rf"(?>{_NOT_A_START_TAG}|{_SCRIPT_OR_STYLE}|<[a-z][^\s/>]*+{_REST_OF_TAG})"

_CHARACTER_REFERENCE = re.compile(
    r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*[;=]?)"
)


def _build_first_link_pattern(after_tag: str) -> str:
    link_prefix = rf"<{re.escape(after_tag)}{_TAG_NAME_END}{_REST_OF_TAG}{_NOT_A_START_TAG}*+<a{_TAG_NAME_END}"
    skipped_tokens = (
        rf"(?:(?!{link_prefix}{_ATTRIBUTES_BEFORE_HREF}{_HREF_PREFIX}){_ANY_TOKEN})*+"
    )
    earlier_hrefs = rf"(?:{_ATTRIBUTES_BEFORE_HREF}{_HREF_PREFIX}{_ATTRIBUTE_VALUE}(?={_ATTRIBUTES_BEFORE_HREF}{_HREF_PREFIX}))*+"
    return rf"(?is)\A{skipped_tokens}{link_prefix}{earlier_hrefs}{_ATTRIBUTES_BEFORE_HREF}({_HREF_PREFIX}{_ATTRIBUTE_VALUE}){_REST_OF_TAG}"


def _decode_character_reference(match: re.Match) -> str:
    """Decode a numeric reference or a complete entity name, so that ``&copy=1`` in a query string is preserved."""
    name = match[1]
    return (
        html.unescape(match[0])
        if name.startswith("#") or name in html.entities.html5
        else match[0]
    )


def _unescape_html(values: pd.Series) -> pd.Series:
    return values.str.replace(
        _CHARACTER_REFERENCE, _decode_character_reference, regex=True
    )


def extract_first_link(page: Column | str, after_tag: str = "td") -> Column:
    """Extract the decoded ``href`` of the first ``<a href>`` whose preceding start tag is ``after_tag``.

    Tags inside comments, scripts and styles are ignored. If a tag has several ``href`` attributes, the last is used.
    The result is null if there is no such link. Only the link, not the whole page, is sent to the Python worker.
    """
    href_attribute = F.regexp_extract(page, _build_first_link_pattern(after_tag), 1)
    href_value = F.regexp_replace(
        F.nullif(href_attribute, F.lit("")),
        rf"""(?is)\A{_HREF_PREFIX}(["']?)(.*)\1\z""",
        "$2",
    )
    return F.pandas_udf(_unescape_html, "string")(href_value)
