"""Text classification rules: ordered keyword lists that map free text to labels."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterable
from hashlib import sha256
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderledger.functions.text import (
    WHITE_SPACE,
    ColumnOrName,
    as_column,
    lower_ascii,
    matches,
    fill_null,
    normalize_whitespace,
)

# Rules are inlined into the query plan, so the rule table must stay small.
MAX_RULES = 50_000
_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    rule_no: int
    rule_set: str
    token: str
    whole_text: bool
    label: str


def _sql_string_literal(text: str) -> str:
    """Hex-encode a string as a SQL expression to avoid escaping issues. Spark constant-folds it to a literal."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def _normalize_text(text: ColumnOrName, rules: list[Rule]) -> Column:
    """Normalize whitespace and lowercase the text, skipping either step if it cannot affect these rules."""
    if any(rule.whole_text or rule.token.split() != [rule.token] for rule in rules):
        text = normalize_whitespace(text)
    has_letters = any(char in ascii_lowercase for rule in rules for char in rule.token)
    return lower_ascii(text) if has_letters else as_column(text)


def _contains_sql(token: str, key_col: str) -> str:
    return (
        f"contains({key_col}, {_sql_string_literal(token)})"
        if token
        else f"length({key_col}) > 0"
    )


class RuleBook:
    """Compiles rule sets into column expressions, so that labelling needs neither a join nor a UDF.

    A rule matches if its token equals the normalized text or, unless ``whole_text`` is set, is a substring of it.
    ASCII case is ignored. The matching rule with the lowest ``rule_no`` sets the label; empty text gets no label.
    """

    def __init__(self, rules: Iterable[Rule]):
        rules = sorted(rules)
        # Short content hash that changes whenever a rule changes.
        self.version = sha256(repr(rules).encode()).hexdigest()[:16]
        self._sets: dict[str, list[Rule]] = defaultdict(list)
        for rule in rules:
            if rule.token or not rule.whole_text:
                self._sets[rule.rule_set].append(
                    rule._replace(token=rule.token.translate(_ASCII_LOWER_TABLE))
                )

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleBook:
        rows = rules_df.select(*Rule._fields).limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"the rule table has more than {MAX_RULES} rows")
        return cls(Rule(*row) for row in rows)

    def labels(self, rule_set: str) -> list[str]:
        return sorted({rule.label for rule in self._sets[rule_set]})

    def fits(self, rule_set: str, text: ColumnOrName) -> Column:
        """Return whether any rule in the set matches the text. The result is never null."""
        patterns = [
            (
                rf"^{_escape_regex(rule.token)}\z"
                if rule.whole_text
                else _escape_regex(rule.token) or "."
            )
            for rule in self._sets[rule_set]
        ]
        return (
            fill_null(
                matches(normalize_whitespace(text), "(?i)" + "|".join(patterns)), False
            )
            if patterns
            else F.lit(False)
        )

    def mentions(
        self, rule_set: str, labels: Collection[str], text: ColumnOrName
    ) -> Column:
        """Return whether the raw text contains the token of any rule with one of the given labels."""
        tokens = [
            rule.token.split(" ")
            for rule in self._sets[rule_set]
            if rule.label in labels
        ]
        patterns = [
            f"{WHITE_SPACE}+".join(map(_escape_regex, words)) for words in tokens
        ]
        return matches(text, "(?i)" + "|".join(patterns)) if patterns else F.lit(False)

    def with_labels(
        self, df: DataFrame, **lookups: tuple[str, ColumnOrName]
    ) -> DataFrame:
        """Add a label column for each ``name=(rule_set, text)`` argument; null where no rule matches.

        Each text column is normalized once, in a separate projection, regardless of how many rules use it.
        """
        text_by_key = {}
        rules_by_key = defaultdict(list)
        label_exprs = {}
        for name, (rule_set, text) in lookups.items():
            key = f"_key_of_{text}" if isinstance(text, str) else f"_key_for_{name}"
            text_by_key[key], label_exprs[name] = text, F.expr(
                self._label_sql(rule_set, key)
            )
            rules_by_key[key] += self._sets[rule_set]
        key_exprs = {
            key: _normalize_text(text, rules_by_key[key])
            for key, text in text_by_key.items()
        }
        return df.withColumns(key_exprs).withColumns(label_exprs).drop(*key_exprs)

    def with_label_arrays(
        self, df: DataFrame, output_col: str, rule_set: str, texts: ColumnOrName
    ) -> DataFrame:
        """Add an array column with the label of each element of ``texts``, in the same order."""
        normalized_df = df.withColumn(
            output_col,
            F.transform(texts, lambda text: lower_ascii(normalize_whitespace(text))),
        )
        return normalized_df.withColumn(
            output_col,
            F.expr(
                f"transform({output_col}, _key -> {self._label_sql(rule_set, '_key')})"
            ),
        )

    def _label_sql(self, rule_set: str, key_col: str) -> str:
        """Build the label SQL: consecutive exact-match rules share a map lookup, and substring rules a CASE."""
        exprs = []
        for whole_text, rule_group in groupby(
            self._sets[rule_set], key=lambda rule: rule.whole_text
        ):
            if whole_text:
                label_by_token = {}
                for rule in rule_group:
                    label_by_token.setdefault(rule.token, rule.label)
                exprs.append(
                    f"try_element_at(from_json({_sql_string_literal(json.dumps(label_by_token))}, 'map<string,string>'), {key_col})"
                )
            else:
                branches = (
                    f"WHEN {_contains_sql(rule.token, key_col)} THEN {_sql_string_literal(rule.label)}"
                    for rule in rule_group
                )
                exprs.append(f"CASE {' '.join(branches)} END")
        return f"coalesce({', '.join([*exprs, 'CAST(NULL AS STRING)'])})"
