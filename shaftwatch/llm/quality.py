"""Quality rules kept as a ledger, so that policies can change without a new scan.

Every rule is evaluated once per document.  The ledger holds the measurements
and one bit per failed rule.  A policy is a version name and a set of rules;
applying it, or asking what each of its rules costs, works on the bits alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shaftwatch.llm import textbytes

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters",
            "n_capitals"]

#: A document fails a rule if the condition on its measurements holds.  The
#: order fixes the bits, so new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "long_words": "word_chars > 25 * n_words",
    "few_letters": "2 * n_letters < word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named version of which rules remove a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
CURRENT = Policy("2025-09", tuple(RULES))

_WINDOW = 8
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) >= 0xC0)


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(any: occurs twice or more, later: occurs before) for each value, in order."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    any_, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    any_[order[1:][same]] = any_[order[:-1][same]] = later[order[1:][same]] = True
    return any_, later


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of each text of a flat buffer."""
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(offsets))
    prefix = textbytes.prefix_hashes(textbytes.byte_values(data))

    def per_text(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=texts)

    inside = ~_BLANK[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begin = np.flatnonzero(inside & (first[:-1] | np.append(True, ~inside[:-1])[:len(data)]))
    end = np.flatnonzero(inside & (first[1:] | np.append(~inside[1:], True)[:len(data)])) + 1
    word_text = text[begin]
    salt = textbytes.mixed(np.arange(1, texts + 1, dtype=np.uint64))

    words = textbytes.mixed(textbytes.substring_hashes(prefix, begin, end))
    windows = textbytes.window_hashes(textbytes.prefix_hashes(words), _WINDOW)
    at = np.flatnonzero(word_text[:len(windows)] == word_text[_WINDOW - 1:])
    found, _ = _repeated(textbytes.mixed(windows[at]) ^ salt[word_text[at]])
    change = np.zeros(len(words) + _WINDOW, np.int64)
    np.add.at(change, at[found], 1)
    np.add.at(change, at[found] + _WINDOW, -1)
    covered = np.cumsum(change)[:len(words)] > 0

    breaks = np.flatnonzero(data == 0x0A)
    line_end = np.sort(np.concatenate([breaks, offsets[1:]]))
    line_text = np.sort(np.concatenate([text[breaks], np.arange(texts)]))
    line_begin = np.append(0, line_end[:-1] + 1)
    new_text = np.append(True, line_text[1:] != line_text[:-1])[:len(line_text)]
    line_begin[new_text] = offsets[line_text[new_text]]
    worded = np.searchsorted(begin, line_end) > np.searchsorted(begin, line_begin)
    line_begin, line_end, line_text = line_begin[worded], line_end[worded], line_text[worded]
    _, later = _repeated(textbytes.mixed(textbytes.substring_hashes(prefix, line_begin, line_end))
                         ^ salt[line_text])

    return {
        "n_words": per_text(word_text),
        "word_chars": per_text(text[inside & ((data & 0xC0) != 0x80)]),
        "n_symbols": per_text(text[_SYMBOL[data]]),
        "n_lines": per_text(line_text),
        "n_dup_lines": per_text(line_text[later]),
        "n_repeat_words": per_text(word_text[covered]),
        "n_letters": per_text(text[_LETTER[data]]),
        "n_capitals": per_text(text[_CAPITAL[data]]),
    }


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with ``measures`` (struct of MEASURES) and ``failures`` (a bit per rule).

    Words are parted by ASCII white space.  Lines count if they hold a word.
    n_repeat_words: words in windows of eight that the text holds twice or
    more.  A null or empty text measures 0 throughout.  Columns of the two new
    names are replaced; all others pass through, and so do repeated rows.
    """
    @F.arrow_udf(f"struct<{','.join(f'{m}:long' for m in MEASURES)}>")
    def measured(texts: pa.Array) -> pa.Array:
        data, offsets = textbytes.flat(texts)
        parts = [measure(data[offsets[a]:offsets[z]], offsets[a:z + 1] - offsets[a])
                 for a, z in textbytes.slices(offsets)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[m] for p in parts] or [np.zeros(0, np.int64)]), pa.int64())
             for m in MEASURES], names=MEASURES)

    made = docs.drop("measures", "failures").withColumn("measures", measured("text"))
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"measures.{name}")
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i).cast("long")).otherwise(0))
    return made.withColumn("failures", bits)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """``ledger`` with ``kept`` (no rule of the policy failed) and the policy's version."""
    return (ledger.withColumn("kept", F.col("failures").bitwiseAND(policy.mask) == 0)
            .withColumn("policy", F.lit(policy.version)))


def ablations(ledger: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it removes.

    Documents are counted by their bits first, of which there are few kinds.
    """
    kinds = ledger.groupBy(F.col("failures").bitwiseAND(policy.mask).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in policy.rules])
    return (kinds.select("bits", "count", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0))
                 .alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
                 .alias("removed_by_it_alone")))
