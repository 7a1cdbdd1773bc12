"""Extract candidate secrets from text and compute their numeric features."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    left,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tillwatch.llm import secret_words as words
from tillwatch.llm.arrays import let, prefix_sums

CONTEXT_CHARACTERS = 48

# Candidates are long tokens that are not plain words, assigned values, and private key blocks.
_TOKEN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{20}))[\w+/-]++"
_DOTTED_PARTS = r"(?:\.[\w-]{10,}+){0,2}"
_ASSIGNMENT = r"""[=:][ \t]{0,3}+["']?+"""
_VALUE = r"""(?!//)(?:[^\s"'@/:=]{6,}+(?=@[\w-]++[.:/])|[^\s"',;&<>()=:]{6,}+)"""
_KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+-----END [A-Z ]{1,31}-----"
)
# A quoted value runs to its closing quote, unless that quote opens the next assignment's value.
_IN_QUOTES = "|".join(
    rf"(?<={q})(?:[^{q}\\\n]|\\.|{q}{q}){{6,}}+(?={q})" for q in "\"'"
)
_QUOTED_VALUE = rf"(?:{_IN_QUOTES})(?!(?<=[=:][ \t]{{0,3}}).{_VALUE})"
_ASSIGNED_VALUE = f"{_ASSIGNMENT}(?:{_KEY_BLOCK}|{_QUOTED_VALUE}|{_VALUE})"
_CANDIDATE = f"{_KEY_BLOCK}|{_ASSIGNED_VALUE}|{_TOKEN}{_DOTTED_PARTS}"
_NESTED_CANDIDATE = (
    f"(?:^|{_ASSIGNMENT})(?:{_KEY_BLOCK}|{_VALUE})|{_KEY_BLOCK}|{_TOKEN}{_DOTTED_PARTS}"
)


def split_at_candidates(text: Column, pattern: str = _CANDIDATE) -> Column:
    """Split text into an array of `(plain, value)` structs: the preceding text and a candidate.

    The last element holds the remaining text and a null value. Returns null if nothing matches.
    """

    def build_part(preceding_text: Column, match: Column) -> Column:
        assignment = regexp_extract(match, f"^{_ASSIGNMENT}", 0)
        value = substr(match, F.length(assignment) + 1)
        return struct(
            concat_ws("", preceding_text, assignment).alias("plain"),
            value.alias("value"),
        )

    def build_parts(matches: Column) -> Column:
        return when(
            size(matches) > 0, zip_with(split(text, pattern), matches, build_part)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_parts)


def extract_findings(parts: Column) -> Column:
    """Return one array per candidate: its own finding, then any nested in its quoted value.

    A finding has a `start` offset in code points, a `value`, and the context `before` and `after`.
    """

    def add_nested_findings(finding: Column, index: Column) -> Column:
        nested_parts = split_quoted_value(parts[index])
        nested = _extract_findings_at_offset(
            nested_parts, finding["start"], finding["before"], finding["after"]
        )
        return concat(array(finding), coalesce(nested, array()))

    return transform(
        _extract_findings_at_offset(parts, lit(0), lit(""), lit("")),
        add_nested_findings,
    )


def split_quoted_value(part: Column) -> Column:
    """Split a quoted value at its nested candidates, since benign text may contain a secret.

    Returns null if the part is not quoted or contains no smaller candidate.
    """
    is_quoted = right(part["plain"], lit(1)).isin('"', "'")
    is_compound = is_quoted & ~part["value"].rlike(rf"^(?>{_NESTED_CANDIDATE})\z")
    return when(is_compound, split_at_candidates(part["value"], _NESTED_CANDIDATE))


def _extract_findings_at_offset(
    parts: Column, offset: Column, leading: Column, trailing: Column
) -> Column:
    """Extract findings from parts starting at `offset`, with `leading` and `trailing` context."""
    context_length = lit(CONTEXT_CHARACTERS)

    def build_findings(parts: Column, end_offsets: Column) -> Column:
        def build_finding(part: Column, index: Column) -> Column:
            # A neighbouring word, like the name in `config: password=...`, may be a candidate too.
            previous_part = get(parts, index - 1)
            next_part = get(parts, index + 1)
            before = concat_ws(
                "", coalesce(previous_part["value"], leading), part["plain"]
            )
            after = concat_ws(
                "", next_part["plain"], coalesce(next_part["value"], trailing)
            )
            return struct(
                (offset + get(end_offsets, index) - F.length(part["value"])).alias(
                    "start"
                ),
                right(before, context_length).alias("before"),
                part["value"].alias("value"),
                left(after, context_length).alias("after"),
            )

        return transform(F.slice(parts, 1, size(parts) - 1), build_finding)

    def locate_findings(parts: Column) -> Column:
        lengths = transform(
            parts, lambda part: F.length(concat(part["plain"], part["value"]))
        )
        return let(
            prefix_sums(lengths), lambda end_offsets: build_findings(parts, end_offsets)
        )

    return let(parts, locate_findings)


def features(path: Column, before: Column, value: Column, after: Column) -> Column:
    """Return a finding's feature vector as an array of doubles. Null text is treated as empty."""
    path, before, value, after = (
        nvl(column, lit("")) for column in (path, before, value, after)
    )
    before = lower(right(before, lit(CONTEXT_CHARACTERS)))
    after = lower(left(after, lit(CONTEXT_CHARACTERS)))
    length = greatest(F.length(value), lit(1))
    example_pattern = _build_regex_alternation(words.EXAMPLE_WORDS)

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    feature_columns = [
        # Length, character distribution and transitions between character classes.
        length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[0-9a-fA-F-]"),
        match_ratio(r"[^\p{L}\d]"),
        size(array_distinct(split(value, ""))),
        regexp_count(value, lit(r"\p{Ll}+|\p{Lu}+|\d+|[^\p{L}\d]+")) / length,
        regexp_count(value, lit(r"\d(?=[a-zA-Z])|[a-zA-Z](?=\d)")) / length,
        regexp_count(value, lit(r"(.)(?=\1)")) / length,
        # Word count and word list matches.
        regexp_count(value, lit(r"\S+")),
        match_ratio(f"(?i){_build_regex_alternation(words.DICTIONARY)}"),
        lower(value).rlike(example_pattern),
        value.rlike(f"^{_build_regex_alternation(words.ISSUER_PREFIXES)}"),
        # File path features.
        lower(path).rlike(example_pattern),
        lower(path).rlike(_build_regex_alternation(words.SETTINGS_WORDS)),
        # Surrounding context features.
        before.rlike(
            rf"{_build_regex_alternation(words.CREDENTIAL_WORDS)}s?(?: is)?\W*$|://[^\s/:]+:$"
        ),
        before.rlike(
            rf"(?<![a-z]){_build_regex_alternation(words.IDENTIFIER_WORDS)}\W*$"
        ),
        before.rlike(f"{_ASSIGNMENT}$"),
        concat_ws(" ", before, after).rlike(example_pattern),
    ]
    return array(*(column.cast("double") for column in feature_columns))


def _build_regex_alternation(choices: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(choices, key=len, reverse=True)))})"
