"""Cheap, noisy labelling functions (voters) for toxicity: lexicons, regex patterns, and lexicons mined from examples."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    scratch_table,
)
from relval.llm.frames import map_sliding_windows, with_python_columns

# A term is a lowercase word, or a stem followed by this wildcard, which matches one or more letters.
STEM_MARKER = "+"
STEM_LENGTHS = range(3, 11)
# Log-likelihood ratio threshold. About one term in a million reaches it by chance.
MIN_EVIDENCE = 14
MIN_PRECISION = 0.7
# A stem is too broad if a single longer term accounts for at least this fraction of its hits.
DOMINANT_SHARE = 0.8
MINING_ROUNDS = 2
_WORD = re.compile(r"[^\W\d_]*")


@dataclass(frozen=True)
class Voter:
    """Votes toxic if at least ``min_words`` distinct words match its ``terms``, or the text matches its RE2 ``pattern``."""

    name: str
    terms: frozenset[str] = frozenset()
    min_words: int = 1
    pattern: str | None = None


# Common abusive words in English. Other languages and slang rely on the mined lexicons.
INSULTS = frozenset(
    "clown clowns cretin dimwit fool fools idiot idiots imbecile jerk loser losers moron morons nitwit".split()
)
CONTEMPT = frozenset(
    "brainless disgusting dumb idiotic moronic pathetic repulsive stupid ugly useless vile worthless".split()
)
DEHUMANISING = frozenset(
    "filth garbage lowlife parasite parasites scum scumbag subhuman trash vermin".split()
)
PROFANITY = frozenset(
    "asshole assholes bastard bastards bitch bitches bullshit crap fuck fuck+ shit shitty".split()
)
DEFAULT_VOTERS = (
    Voter("insult", INSULTS),
    Voter("contempt", CONTEMPT),
    Voter("dehumanising", DEHUMANISING),
    Voter("profanity", PROFANITY),
    Voter(
        "sustained abuse", INSULTS | CONTEMPT | DEHUMANISING | PROFANITY, min_words=2
    ),
    Voter(
        "masked profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t)",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(i('ll| will)|gonna|going to) (kill|hurt|beat|destroy) (you|u)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(shut up|go to hell|drop dead|kill yourself|nobody (likes|wants) you)\b",
    ),
    Voter(
        "personal attack",
        pattern=r"(?i)\b(you suck|(hate|screw|damn) you|you('re| are) (nothing but|a waste of))\b",
    ),
)


def get_voter_terms(voters: Iterable[Voter]) -> frozenset[str]:
    return frozenset(term for voter in voters for term in voter.terms)


def matches_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class TermMatcher:
    """Matches multiple terms in a single pass over a text using Aho-Corasick."""

    def __init__(self, terms: Iterable[str]):
        self.terms = frozenset(terms)
        self.automaton = ahocorasick.Automaton()
        for term in self.terms:
            self.automaton.add_word(prefix := term.removesuffix(STEM_MARKER), prefix)
        self.automaton.make_automaton()

    def find(self, text: str) -> set[tuple[str, str]]:
        """Return all (term, matched word) pairs in the text."""
        text, matches = text.lower(), set()
        for last_index, prefix in self.automaton.iter(text) if self.terms else ():
            start = last_index + 1 - len(prefix)
            if not (start and text[start - 1].isalpha()):
                suffix = _WORD.match(text, last_index + 1)[0]
                if (term := prefix + STEM_MARKER * bool(suffix)) in self.terms:
                    matches.add((term, prefix + suffix))
        return matches


class VoterEnsemble:
    """Applies multiple voters to batches of texts."""

    def __init__(self, voters: Sequence[Voter]):
        self.voters = voters
        self.matcher = TermMatcher(get_voter_terms(voters))

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask per text, with one bit set for each voter that flags it as toxic."""
        matches_per_text = [self.matcher.find(text) for text in texts.to_pylist()]
        bitmasks = np.zeros(len(texts), np.int32)
        for bit, voter in enumerate(self.voters):
            word_counts = np.array(
                [
                    len({word for term, word in matches if term in voter.terms})
                    for matches in matches_per_text
                ]
            )
            bitmasks[word_counts >= voter.min_words] |= 1 << bit
            if voter.pattern:
                bitmasks[matches_pattern(texts, voter.pattern)] |= 1 << bit
        return bitmasks


def build_mining_examples(sample: DataFrame) -> DataFrame:
    """Return the distinct ``words``, ``toxic`` probability and ``weight`` of each text in a bounded sample.

    A heavily duplicated toxic text would make all of its rare words look toxic, so near-duplicates are
    removed: a text is dropped if it shares one of its smallest shingle hashes with a text earlier in hash order.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0).alias("words")
    examples = scratch_table(
        sample.select(F.xxhash64("text").alias("example"), words, "toxic", "weight")
    )
    shingles = map_sliding_windows("words", 5, lambda _, tokens: F.xxhash64(*tokens))
    near_duplicates = (
        examples.select(
            "example", F.explode(F.slice(F.sort_array(shingles), 1, 3)).alias("sign")
        )
        .withColumn("first", F.min("example").over(Window.partitionBy("sign")))
        .filter("example != first")
    )
    deduplicated = examples.join(
        broadcast_if_small(near_duplicates.select("example")), "example", "left_anti"
    )
    return materialize(
        deduplicated.select(F.array_distinct("words").alias("words"), "toxic", "weight")
    )


def mine_terms(examples: DataFrame) -> dict[str, float]:
    """Return the precision of each word and stem that predicts toxicity in the output of ``build_mining_examples``."""
    sum_exprs = {
        "seen": "1",
        "hits": "toxic",
        "mass": "weight",
        "toxic_mass": "weight * toxic",
    }
    word_stats = materialize_with_metrics(
        examples.selectExpr("explode(words) AS word", "toxic", "weight")
        .groupBy("word")
        .agg(*(F.expr(f"sum({value}) AS {name}") for name, value in sum_exprs.items())),
        base_rate=F.expr("(sum(hits) + 0.5) / (sum(seen) + 1)"),
    )
    word = F.col("word")
    base_rate = word_stats.metrics["base_rate"] or 0.5
    stems = (
        F.when(
            F.length(word) > size,
            F.concat(F.left(word, F.lit(size)), F.lit(STEM_MARKER)),
        )
        for size in STEM_LENGTHS
    )
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / (F.col("seen") * rate)), F.lit(0))
        for count, rate in (
            (F.col("hits"), base_rate),
            (F.col("seen") - F.col("hits"), 1 - base_rate),
        )
    )
    candidates = (
        word_stats.frame.select(
            F.explode(F.array_compact(F.array(word, *stems))).alias("term"), *sum_exprs
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .withColumns(
            {
                "evidence": log_likelihood_ratio,
                "precision": F.col("toxic_mass") / F.col("mass"),
            }
        )
        .filter(
            (F.col("evidence") >= MIN_EVIDENCE) & (F.col("precision") >= MIN_PRECISION)
        )
        .filter(F.col("hits") > base_rate * F.col("seen"))
        .select("term", "hits", "precision")
        .collect()
    )
    hits = {row.term: row.hits for row in candidates}
    overly_broad_stems = {
        stem
        for term in hits
        for stem in (
            term[:size] + STEM_MARKER
            for size in range(len(term.removesuffix(STEM_MARKER)))
        )
        if stem in hits and hits[term] >= DOMINANT_SHARE * hits[stem]
    }
    return {
        row.term: row.precision
        for row in candidates
        if row.term not in overly_broad_stems
    }


def mine_terms_iteratively(
    examples: DataFrame, known_terms: frozenset[str]
) -> dict[str, float]:
    """Mine terms in rounds, each using only texts with fewer than two words matched so far, to surface rarer terms."""
    mined_terms: dict[str, float] = {}
    for _ in range(MINING_ROUNDS):
        mined_terms = (
            mine_terms(
                _filter_uncovered_examples(examples, known_terms.union(mined_terms))
            )
            | mined_terms
        )
    return mined_terms


def _filter_uncovered_examples(examples: DataFrame, terms: frozenset[str]) -> DataFrame:
    def count_matches(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = TermMatcher(terms)
        return (
            [
                [
                    len({word for _, word in matcher.find(text)})
                    for text in texts.to_pylist()
                ]
            ]
            for texts in batches
        )

    return with_python_columns(
        examples, F.array_join("words", " "), count_matches, "marked int"
    ).filter("marked < 2")


def build_mined_voters(precisions: dict[str, float]) -> list[Voter]:
    """Build voters of varying strictness from the terms returned by ``mine_terms``."""
    high_precision_terms = frozenset(
        term for term, precision in precisions.items() if precision >= 0.95
    )
    stems = frozenset(term for term in precisions if term.endswith(STEM_MARKER))
    return [
        Voter("mined word", frozenset(precisions) - stems),
        Voter("mined stem", stems),
        Voter("sure mined term", high_precision_terms),
        Voter("two mined terms", frozenset(precisions), min_words=2),
        Voter("three mined terms", frozenset(precisions), min_words=3),
    ]
