"""Extract text from HTML elements selected by tag and class.

This helper uses a Python UDF because Spark's regex functions cannot handle arbitrarily nested
elements or decode the thousands of HTML character references.
"""

import re
from collections import Counter
from collections.abc import Sequence
from html import unescape

from pyspark.sql import Column
from pyspark.sql.functions import udf

from tradeledger.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# To stay fast on malformed HTML, a tag match stops at an unquoted "<" and the lookaheads prevent backtracking.
_ATTRIBUTES = r"""(?:[^<>"']+(?![^<>"'])|"[^"]*"|'[^']*')*"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/<>]*)(?=[\s/>]){_ATTRIBUTES}>")
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)


def _opening_tag_pattern(tag: str, css_class: str) -> re.Pattern:
    other_attribute = (
        r"""(?!class\s*=)[^\s=<>]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s<>"']+))?\s+"""
    )
    class_attribute = rf"""class\s*=\s*(["'])(?-i:{re.escape(css_class)})\1"""
    return re.compile(
        rf"<{tag}\s+(?:{other_attribute})*{class_attribute}{_ATTRIBUTES}>", re.I
    )


def _extract_inner_text(page: str, start: int) -> str:
    """Extract the text from ``start`` up to the first unmatched closing tag."""
    fragments, open_tag_counts = [], Counter()
    for tag in _TAG.finditer(page, start):
        fragments.append(page[start : tag.start()])
        start, name = tag.end(), tag[2].lower()
        open_tag_counts[name] += -1 if tag[1] else 1
        if open_tag_counts[name] < 0:
            break
    else:
        fragments.append(page[start:])
    return "".join(map(unescape, fragments)).replace("\n", "")


def extract_element_texts(
    html_column: str, selectors: Sequence[tuple[str, str]]
) -> Column:
    """For each ``(tag, class)`` selector, extract the text of its matches in ``html_column``, in document order.

    Each result includes the text of child elements, with character references decoded and line
    feeds removed.
    """
    patterns = [_opening_tag_pattern(*selector) for selector in selectors]

    def texts(page: str | None) -> list[list[str]]:
        visible_html = _HIDDEN_CONTENT.sub("", page or "")
        return [
            [
                _extract_inner_text(visible_html, match.end())
                for match in pattern.finditer(visible_html)
            ]
            for pattern in patterns
        ]

    # Disable Arrow so that a worker receives batches of 100 full pages instead of thousands.
    return udf(texts, "array<array<string>>", useArrow=False)(html_column)
