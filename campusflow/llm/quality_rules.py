"""Quality of documents by weak supervision, in DataFrame functions only.

Each rule looks at one measure of a text and votes that the text is good (1) or bad (-1), or
abstains (0). Expectation-maximisation over all documents estimates how often each rule
casts each vote on good and on bad documents, and a document's votes then give the posterior
probability that it is good. A good vote counts little where most bad documents get it too. The estimation reads only the number of documents for each
combination of votes, of which there are at most 3 ** len(RULES), whatever the table's size.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.stored import stored

_BLANKS = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the measures of each text: counts of words, their characters, and repetition.

    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts
    words inside any window of three words that occurs again in the text; windows are compared
    by 64-bit hashes. A null text has no words and no lines.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({"_words": F.array_remove(F.split(text, _BLANKS), ""), "_lines": lines})

    def window(word: Column, at: Column) -> Column:
        return F.xxhash64(word, F.get("_words", at + 1), F.get("_words", at + 2))

    docs = docs.withColumn("_windows", F.slice(
        F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    docs = docs.withColumn("_placed", F.when(repeats, F.sort_array(placed)))

    def again(x: Column, i: Column) -> Column:
        other = [F.get("_placed", i + 1)["hash"], F.when(i > 0, F.get("_placed", i - 1)["hash"])]
        return F.coalesce(x["hash"] == other[0], F.lit(False)) | F.coalesce(x["hash"] == other[1], F.lit(False))

    covered = F.flatten(F.transform(F.filter("_placed", again),
                                    lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": _count_of(text, "#*$%&|<>").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_capitals": _count_of(text, _CAPITALS).cast("long"),
        "n_punctuation": _count_of(text, string.punctuation).cast("long"),
        "n_exclaims": _count_of(text, "!").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
    }).drop("_words", "_lines", "_windows", "_placed")


@dataclass(frozen=True)
class Rule:
    """Votes good where `good` holds, else bad where `bad` holds, else abstains (also on null)."""

    name: str
    good: str
    bad: str


RULES = [
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("punctuation", "n_punctuation < 0.07 * word_chars", "n_punctuation > 0.1 * word_chars"),
    Rule("repeated_words", "n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.4 * n_words"),
    Rule("repeated_lines", "n_dup_lines = 0 and n_lines > 2", "n_dup_lines > 2 and n_dup_lines > 0.5 * n_lines"),
    Rule("word_length", "word_chars between 3 * n_words and 10 * n_words",
         "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("capitals", "n_capitals < 0.2 * word_chars", "n_capitals > 0.5 * word_chars"),
    Rule("exclamations", "n_exclaims < 0.05 * n_words", "n_exclaims > 0.3 * n_words"),
    Rule("variety", "n_distinct_words > 0.3 * n_words", "n_distinct_words < 0.1 * n_words"),
]


def _vote(rule: Rule) -> Column:
    return F.when(F.expr(rule.good), 1).when(F.expr(rule.bad), -1).otherwise(0)


#: How often a rule is expected to cast each vote on good and on bad texts.
EXPECTED = {1: 0.9, 0: 0.08, -1: 0.02}, {1: 0.4, 0: 0.2, -1: 0.4}


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """The log-odds of a good document, and what each rule's vote (1, 0, -1) adds to them.

    `patterns` holds combinations of votes and their number of documents. The first estimate
    calls a document bad if any rule does, as each rule knows one kind of bad text. Imagined
    documents, a fiftieth of the real ones, vote as EXPECTED; they keep the two classes from
    drifting to other differences between texts. A good vote never lowers the odds, nor does
    a bad one raise them.
    """
    total = sum(n for _, n in patterns)
    good = [0.05 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, weights, imagined = 0.0, [], 1 + total / 50
    for _ in range(rounds):
        held = sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        prior = math.log((held + 1) / (total - held + 1))
        weights = []
        for k in range(len(patterns[0][0]) if patterns else 0):
            on_good, on_bad = ({v: p * imagined for v, p in votes.items()} for votes in EXPECTED)
            for g, (votes, n) in zip(good, patterns, strict=True):
                on_good[votes[k]] += g * n
                on_bad[votes[k]] += (1 - g) * n
            odds = {v: math.log(on_good[v] / on_bad[v] * (total - held + imagined) / (held + imagined)) for v in on_good}
            weights.append({1: max(0.0, odds[1]), 0: 0.0, -1: min(0.0, odds[-1])})
        odds = [prior + sum(w[v] for w, v in zip(weights, votes, strict=True)) for votes, _ in patterns]
        new = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
        if max((abs(a - b) for a, b in zip(good, new, strict=True)), default=0) < 1e-6:
            break
        good = new
    return prior, weights


def judged(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None,
           rules: list[Rule] | None = None) -> DataFrame:
    """Add the measures, `quality_probability`, `base_failed` and `kept` to the documents.

    `keep` names the columns to carry along (all, if not given); what it leaves out is not
    stored. Texts are kept if they are more likely good than bad, whatever their length; those
    with more than half of their words repeated, or without words (null and empty ones too),
    never are. `base_failed` also holds for texts under 50 words. Columns of `docs` with the name
    of a measure are replaced. An empty table gives an empty result.
    """
    rules = rules or RULES
    keep = docs.columns if keep is None else keep
    found = measured(docs.select(*dict.fromkeys([*keep, text_column])), text_column)
    if text_column not in keep:
        found = found.drop(text_column)
    found = stored(found, "document-quality")
    votes = [_vote(rule).alias(rule.name) for rule in rules]
    counts = found.select(*votes).groupBy(*[rule.name for rule in rules]).count().collect()
    prior, weights = estimate([(tuple(row)[:-1], row["count"]) for row in counts])
    odds = F.lit(prior)
    for rule, added in zip(rules, weights, strict=False):
        odds += F.when(_vote(rule) == 1, added[1]).when(_vote(rule) == -1, added[-1]).otherwise(0.0)
    return found.withColumn("quality_probability", 1 / (1 + F.exp(-odds))) \
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")) \
        .withColumn("kept", F.expr("n_words > 0 and 100 * n_repeat_words <= 50 * n_words and quality_probability >= 0.5"))
