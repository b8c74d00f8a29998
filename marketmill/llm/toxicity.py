"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Every word of a text is run through the lexicon's Levenshtein automaton. A match counts double when
its context contains a second-person word. A match in a quotation or reported speech is a mention:
mentions are not summed, and have their own coefficient.

Labelled documents are used to learn the terms, an allowlist of similar but harmless words, and the
calibration that converts the evidence into a probability.
"""

from __future__ import annotations

import bisect
import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    inline,
    least,
    lit,
    log,
    log1p,
    split,
    when,
    xxhash64,
)

from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.lexicon import FuzzyMatcher, FuzzyMatch
from marketmill.runtime import materialize, scratch_scope

# Common English insults, included in the lexicon unless the labels contradict them.
SEED_TERMS = tuple(
    """asshole bastard bitch cretin dickhead dimwit douchebag dumbass halfwit idiot imbecile jackass
    lowlife moron motherfucker scumbag shithead slut stupid wanker whore""".split()
)
# Second-person words and reported-speech markers in English, French, German and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself tu toi vous dich dir dein deine euch tú usted ustedes eres".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote called quote quoted word term slur insult dit écrit mot terme insulte sagte
    schrieb nannte wort begriff beleidigung dijo escribió llamó palabra término insulto""".split()
)

CONTEXT_WINDOW_WORDS = 4
SECOND_PERSON_FACTOR = 2.0
FACTOR_PER_EDIT = 0.75
SEED_WEIGHT = 5.0
# Terms of at least this length are rarely within one edit of an ordinary word.
MIN_DISTINCTIVE_LENGTH = 8
MAX_CACHED_WORDS = 500_000

# Priors: the probability that a text with an abusive word is toxic, the log odds that a word is
# abusive, and the mean and variance of the score's coefficients.
TERM_PRECISION = 0.95
TERM_LOG_ODDS = -7.0
PRIOR_COEFFICIENTS = (-3.0, 3.0, 0.5)
PRIOR_VARIANCE = 4.0

_WORD = re.compile(r"[^\W_]+(?:[@$!*]+[^\W_]+)*")
_REPEATED_CHAR = re.compile(r"(.)(?=\1)")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_QUOTATION = re.compile(
    r"""(?<!\w)(?:"[^"\n]*"|'[^'\n]*'(?!\w))|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|‘[^‘’\n]*’|^>.*""",
    re.MULTILINE,
)
_EVIDENCE_SCHEMA = "abuse double, mention double, toxic_terms array<string>"
_CONTEXT_BITS = 64


class Term(NamedTuple):
    """A lexicon term's weight, and label counts for the other words that fuzzy-match it.

    ``n_abusive`` of those words occur mostly in toxic texts, and ``n_ordinary`` are harmless words
    seen in exactly one clean text.
    """

    weight: float
    n_abusive: int = 0
    n_ordinary: int = 0


def max_edit_distance(term: str) -> int:
    """Return the edits allowed: none for short terms, which are one edit from many other words."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def is_obfuscation(word: str, term: str) -> bool:
    """Return whether a fuzzy match contains non-letters, or only reorders or repeats letters.

    Ordinary words rarely differ from a term in these ways.
    """
    collapsed_word, collapsed_term = (
        _REPEATED_CHAR.sub("", text) for text in (word, term)
    )
    return (
        not word.isalpha()
        or sorted(word) == sorted(term)
        or collapsed_word == collapsed_term
    )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of similar but ``harmless`` words, and the score calibration.

    ``coefficients`` are the intercept and the weights of log(1 + abuse) and log(1 + mention).
    """

    terms: Mapping[str, Term]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Collection[str] = SEED_TERMS) -> ToxicityModel:
        """Build a model from terms alone, without labelled data."""
        return cls({_normalize_text(term): Term(SEED_WEIGHT) for term in terms})

    def nearest_term(self, word: str) -> FuzzyMatch | None:
        """Match a lower-case word to its nearest term, allowing misspellings and leetspeak."""
        if word in self.terms:
            return FuzzyMatch(0, word)
        if word in self.harmless or word.isdigit():
            return None
        return self._matcher.nearest(
            word if word.isalpha() else word.translate(_LEETSPEAK_TABLE)
        )

    def evidence(self, text: str) -> tuple[float, float, list[str]]:
        """Return a text's total abuse weight, maximum mention weight and matched terms."""
        text = _normalize_text(text)
        words = _WORD.findall(text)
        hits = self._hits_among(set(words))
        abuse = mention = 0.0
        if not hits:
            return abuse, mention, []
        quote_offsets = [
            offset for quote in _QUOTATION.finditer(text) for offset in quote.span()
        ]
        for index, word_match in enumerate(_WORD.finditer(text)):
            if word_match[0] not in hits:
                continue
            weight = self._weight_of(word_match[0], hits[word_match[0]])
            before = words[max(index - CONTEXT_WINDOW_WORDS, 0) : index]
            after = words[index + 1 : index + 1 + CONTEXT_WINDOW_WORDS]
            is_quoted = bisect.bisect(quote_offsets, word_match.start()) % 2 == 1
            is_targeted = not SECOND_PERSON_WORDS.isdisjoint(before + after)
            if is_quoted or not (
                is_targeted or REPORTED_SPEECH_WORDS.isdisjoint(before)
            ):
                mention = max(mention, weight)
            else:
                abuse += weight * (SECOND_PERSON_FACTOR if is_targeted else 1.0)
        return abuse, mention, sorted({match.term for match in hits.values()})

    def _weight_of(self, word: str, match: FuzzyMatch) -> float:
        """Return a match's weight, discounted by edit distance and the risk of a false positive."""
        weight, n_abusive, n_ordinary = self.terms[match.term]
        if not is_obfuscation(word, match.term):
            is_distinctive = len(match.term) >= MIN_DISTINCTIVE_LENGTH * match.edits
            # A single fuzzy match in a toxic text may be a coincidence.
            n_supporting = max(n_abusive - 1, 0)
            weight *= (n_supporting + is_distinctive) / (n_supporting + n_ordinary + 1)
        return weight * FACTOR_PER_EDIT**match.edits

    def _hits_among(self, words: set[str]) -> dict[str, FuzzyMatch]:
        if len(self._misses) > MAX_CACHED_WORDS:
            self._misses.clear()
        candidates = words - self._misses
        matches = ((word, self.nearest_term(word)) for word in candidates)
        hits = {
            word: match
            for word, match in matches
            if match and self._weight_of(word, match)
        }
        self._misses.update(candidates.difference(hits))
        return hits

    @cached_property
    def _matcher(self) -> FuzzyMatcher:
        return FuzzyMatcher({term: max_edit_distance(term) for term in self.terms})

    @cached_property
    def _misses(self) -> set[str]:
        return set()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1), its ``abuse`` and ``mention`` features, and ``toxic_terms``.

    The score depends only on the full ``text``, so duplicate rows get the same score. A null or
    empty text scores like any text with no matches. No shuffle is needed, empty input gives empty
    output, and existing columns are preserved unless an added column has the same name.
    """
    evidence_df = with_struct_fields(docs, _build_evidence_column(model))
    log_odds = sum(
        weight * x for weight, x in zip(model.coefficients, _build_feature_columns())
    )
    return evidence_df.withColumn("toxicity", 1 / (1 + exp(-log_odds)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = SEED_TERMS,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are sampled by a hash of their id, which bounds the
    data broadcast and collected. The model includes every term and harmless word found in the
    sample. Labels with a null in either column are ignored, and a document with conflicting labels
    counts as toxic. Returns the seed-term model unless both classes are present.
    """
    seed_model = ToxicityModel.of_terms(seed_terms)
    sample = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with scratch_scope():
        examples = materialize(texts.join(broadcast(sample), "doc_id"))
        toxic_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return seed_model
        vocabulary = materialize(_build_vocabulary(examples, toxic_rate))
        model = _learn_terms(seed_model, vocabulary)
        model = _learn_harmless_words(model, vocabulary)
        return _calibrate_model(model, examples)


def _build_evidence_column(model: ToxicityModel) -> Column:
    # Copy the model to avoid serialising an automaton that may be cached on the driver.
    return apply_row_udf(replace(model).evidence, _EVIDENCE_SCHEMA, text_or_empty())


def _build_feature_columns() -> list[Column]:
    return [lit(1.0), log1p("abuse"), log1p("mention")]


def _hash_word_contexts(text: str) -> tuple[str, np.ndarray]:
    """Return a text's distinct words, space-separated, and a hash of each word's two neighbours."""
    words = _WORD.findall(_normalize_text(text))
    neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
    hashes = [
        zlib.crc32(f"{left} {right}".encode()) for left, right in neighbours.values()
    ]
    return " ".join(neighbours), (np.array(hashes, np.int64) % _CONTEXT_BITS).astype(
        np.int8
    )


def _build_vocabulary(examples: DataFrame, toxic_rate: float) -> DataFrame:
    """Count ``n_toxic`` and ``n_clean`` texts per ``word``, with the ``log_odds`` it is abusive.

    Duplicates of one toxic text would make all its rare words look abusive. A word's toxic count is
    therefore capped at its number of distinct contexts, estimated from a bitmap of their hashes.
    """
    word_contexts = apply_row_udf(
        _hash_word_contexts, "words string, contexts array<tinyint>", "text"
    )
    occurrences = (
        with_struct_fields(examples, word_contexts)
        .select(
            "toxic", inline(arrays_zip(split("words", " ").alias("word"), "contexts"))
        )
        .filter("word != ''")
    )
    context_bit = when(col("toxic"), expr("shiftleft(1L, contexts)")).otherwise(0)
    unset_fraction = 1 - bit_count(bit_or(context_bit)) / _CONTEXT_BITS
    n_contexts = when(unset_fraction > 0, F.round(-_CONTEXT_BITS * log(unset_fraction)))
    counts = occurrences.groupBy("word").agg(
        least(count_if("toxic"), n_contexts).alias("n_toxic"),
        count_if(~col("toxic")).alias("n_clean"),
    )
    toxic_evidence = col("n_toxic") * math.log(TERM_PRECISION / toxic_rate)
    clean_evidence = col("n_clean") * math.log((1 - toxic_rate) / (1 - TERM_PRECISION))
    return counts.withColumn(
        "log_odds", TERM_LOG_ODDS + toxic_evidence - F.abs(clean_evidence)
    )


def _learn_terms(model: ToxicityModel, vocabulary: DataFrame) -> ToxicityModel:
    """Add words that are more likely abusive than not, and drop terms the labels contradict."""
    clean_rate = (col("n_clean") + 1) / (col("n_clean") + col("n_toxic") + 2)
    learned = vocabulary.filter("log_odds > 0").select("word", -log(clean_rate))
    rejected = vocabulary.filter(col("word").isin(list(model.terms))).filter(
        "n_clean > n_toxic + 1"
    )
    rejected_words = {row["word"] for row in rejected.collect()}
    terms = {
        word: term for word, term in model.terms.items() if word not in rejected_words
    }
    for word, weight in learned.collect():
        terms[word] = max(Term(weight), terms.get(word, Term(0.0)))
    return replace(model, terms=terms)


def _learn_harmless_words(model: ToxicityModel, vocabulary: DataFrame) -> ToxicityModel:
    """Allowlist fuzzy matches that occur at least as often in clean texts as in toxic ones.

    Harmless words seen only once estimate how many more are missing from the sample, so each one
    lowers the weight of the term's fuzzy matches. Fuzzy matches in toxic texts raise it.
    """
    match = apply_row_udf(model.nearest_term, "edits int, term string", "word")
    fuzzy_matches = with_struct_fields(vocabulary, match).filter(
        col("term") != col("word")
    )
    harmless = set()
    n_abusive = Counter()
    n_ordinary = Counter()
    for row in fuzzy_matches.collect():
        if row.n_toxic > row.n_clean:
            n_abusive[row.term] += 1
        else:
            harmless.add(row.word)
            n_ordinary[row.term] += row.n_clean == 1
    terms = {
        word: Term(term.weight, n_abusive[word], n_ordinary[word])
        for word, term in model.terms.items()
    }
    return replace(model, terms=terms, harmless=frozenset(harmless))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the score's logistic regression, with a Gaussian prior around the default values."""
    evidence_df = with_struct_fields(examples, _build_evidence_column(model))
    per_document = evidence_df.groupBy("doc_id", "toxic").agg(
        *(F.max(name).alias(name) for name in ("abuse", "mention"))
    )
    table = per_document.select(
        col("toxic").cast("double"), *_build_feature_columns()
    ).toArrow()
    labels, *columns = (column.to_numpy() for column in table.columns)
    features = np.column_stack(columns)
    prior = np.array(PRIOR_COEFFICIENTS)

    coefficients = prior
    for _ in range(100):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = (
            features.T @ (predicted - labels) + (coefficients - prior) / PRIOR_VARIANCE
        )
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)) / PRIOR_VARIANCE, gradient)
        # Full Newton steps overshoot when the classes are almost separable.
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return replace(model, coefficients=tuple(coefficients.round(6).tolist()))
