"""Extract language signals from a web page's visible text, markup and URL."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, nullif, regexp_extract

from ordertide.llm.batches import map_texts

# Unclosed elements match to the end of the input, which also keeps each search linear.
_HIDDEN_CONTENT_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.I | re.S
)
_BOILERPLATE_PATTERN = re.compile(
    r"<(nav|footer|aside)\b.*?(?:</\1\s*>|\Z)", re.I | re.S
)
_TAG_PATTERN = re.compile(r"<[!/?a-zA-Z][^<>]*>")

_PRIMARY_SUBTAG_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_PRIMARY_SUBTAG_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_PRIMARY_SUBTAG_PATTERN}",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
# A top-level domain, or a country-code TLD with a common second level, such as co.uk or com.br.
_PUBLIC_SUFFIX_PATTERN = (
    r"(?:(?:ac|co|com|edu|gob|gouv|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*)"
)


def extract_language_signals(url: Column, markup: Column) -> list[Column]:
    """Return a page's ``text``, ``declared`` language and ``host`` columns, null where missing."""
    declared = coalesce(
        *(
            _extract_or_null(markup, pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )
    host = nullif(btrim(_extract_or_null(lower(url), _HOST_PATTERN), lit(".")), lit(""))
    text = extract_visible_text(markup)
    return [text.alias("text"), lower(declared).alias("declared"), host.alias("host")]


def extract_visible_text(markup: Column) -> Column:
    """Extract visible text, removing nav, footer and aside elements unless no text would remain."""

    def html_to_text(page: str) -> str:
        visible_html = _HIDDEN_CONTENT_PATTERN.sub(" ", page)
        main_text = _TAG_PATTERN.sub(
            " ", _BOILERPLATE_PATTERN.sub(" ", visible_html)
        ).strip()
        return html.unescape(main_text or _TAG_PATTERN.sub(" ", visible_html))

    return map_texts(
        lambda pages: pa.array(map(html_to_text, pages.to_pylist())), "string", markup
    )


def extract_domain(host: Column) -> Column:
    """The registered domain, such as example.co.uk; the host itself if it has none."""
    return coalesce(
        _extract_or_null(host, rf"(?:^|\.)([^.]++\.{_PUBLIC_SUFFIX_PATTERN})$"), host
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or an empty string for a bare hostname or IP address."""
    return regexp_extract(host, r"\.([a-z][a-z0-9-]*)$", 1)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
