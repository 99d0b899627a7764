"""Tokenize text: split into words, strip the footer, lowercase, remove stop words and lemmatize.

Every step after the split depends only on the individual word, so the word lists are first compiled
into a single `(word, term)` rules table. A null term drops the word, and a word with no rule passes
through unchanged. The table size is independent of the corpus, and applying it takes one lookup per
word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    inline,
    isnull,
    left,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    udf,
    when,
)

from maltlens.functions.text import (
    FOOTER_WORD_COUNT,
    drop_last,
    normalize_for_splitting,
    is_ascii,
    split_words,
)
from maltlens.operators.blocks import to_single_batch, to_list_array
from maltlens.operators.joins import join_dimension
from maltlens.operators.sizing import estimate_size_bytes
from maltlens.sources.scratch import materialize
from maltlens.sources.tables import Tables

# English (plural suffix, singular suffix) pairs.
PLURAL_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)
# Numerals from 0 up to this limit (exclusive) are stop words: they carry no taste information.
NUMERAL_STOP_WORD_LIMIT = 100
_MAX_LITERALS = 2_000


def add_numeral_stop_words(stop_words: DataFrame) -> DataFrame:
    """Add the numerals 0 to 99 to the stop words. This does not cover `100`, `07` or `12oz`."""
    numerals = stop_words.sparkSession.range(NUMERAL_STOP_WORD_LIMIT, numPartitions=1)
    return stop_words.select("word").union(numerals.select(col("id").cast("string")))


def build_noun_lemmas(lexicon: DataFrame) -> DataFrame:
    """Map each `word` to its noun lemma (`term`), omitting words that are their own lemma.

    The candidate lemmas are the word itself, if it is a noun, and the nouns that list it as an
    irregular form or, if there are none, the nouns it is a regular plural of. The shortest candidate
    is chosen, with ties broken by code point order. Plurals are generated from the lexicon by
    applying the suffix rules in reverse, so no corpus is needed.
    """
    noun = col("noun")

    def build_form(word: Column, form_type: str) -> Column:
        return struct(word.alias("word"), lit(form_type).alias("how"))

    def pluralize(plural_suffix: str, singular_suffix: str) -> Column:
        word = concat(
            left(noun, length(noun) - len(singular_suffix)), lit(plural_suffix)
        )
        return build_form(when(noun.endswith(singular_suffix), word), "regular")

    regular_forms = array(
        build_form(noun, "itself"), *(pluralize(*rule) for rule in PLURAL_SUFFIX_RULES)
    )
    forms = lexicon.select(noun, inline(regular_forms)).union(
        lexicon.select(noun, explode("irregular_forms"), lit("irregular"))
    )

    def shortest_except(form_type: str) -> Column:
        return F.min(when(col("how") != form_type, struct(length(noun), noun)))["noun"]

    is_irregular = bool_or(col("how") == "irregular")
    lemma = when(is_irregular, shortest_except("regular")).otherwise(
        shortest_except("irregular")
    )
    lemmas = forms.dropna(subset="word").groupBy("word").agg(lemma.alias("term"))
    return lemmas.filter(col("word") != col("term"))


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizes the `text` column into terms using a word-to-term rules table.

    Attributes:
        footer_words: Number of trailing words to strip from each text.
        ascii_only: Whether to also drop words that contain non-ASCII characters.
        broadcast_bytes: Maximum stored size of a rules table to broadcast. Independent of the
            session's broadcast threshold, because the fallback shuffles every word of every text.
        only_drops: Whether the rules only drop words and never replace them.
    """

    rules: DataFrame
    footer_words: int = FOOTER_WORD_COUNT
    ascii_only: bool = False
    broadcast_bytes: int = 16 << 20
    only_drops: bool = False

    @classmethod
    def from_lists(
        cls, stop_words: DataFrame, base_forms: DataFrame | None = None
    ) -> "Tokenizer":
        """Build a tokenizer that drops `stop_words` and maps other words through `base_forms`."""
        rules = stop_words.select(
            "word", lit(None).cast("string").alias("term")
        ).distinct()
        if base_forms is not None:
            rules = rules.unionByName(base_forms.join(stop_words, "word", "left_anti"))
        return cls(rules, only_drops=base_forms is None)

    @classmethod
    def for_words(cls, tables: Tables) -> "Tokenizer":
        """Build a tokenizer that drops stop words and small numerals, without lemmatizing."""
        return cls.from_lists(add_numeral_stop_words(tables.read("stop_words")))

    @classmethod
    def for_lemmas(cls, tables: Tables) -> "Tokenizer":
        """Build the model's tokenizer: `for_words` plus noun lemmatization."""
        stop_words = add_numeral_stop_words(tables.read("stop_words"))
        return cls.from_lists(
            stop_words, build_noun_lemmas(tables.read("noun_lexicon"))
        )

    @classmethod
    def for_stems(cls, tables: Tables) -> "Tokenizer":
        """Build a tokenizer that drops stop words, keeps numerals and stems via `word_stems`."""
        stems = tables.read("word_stems").withColumnRenamed("stem", "term")
        return cls.from_lists(tables.read("stop_words"), stems)

    def without_footer(self) -> "Tokenizer":
        """Return a copy with footer stripping disabled, for texts that aren't reviews."""
        return replace(self, footer_words=0)

    def with_stemmer(
        self, stemmer: Callable[[str], str], texts: DataFrame
    ) -> "Tokenizer":
        """Return a copy that stems the terms of `texts`, with one call per distinct word."""
        word_terms = self.occurrences(texts.select("text")).distinct()
        stems = materialize(
            word_terms.withColumn("term", udf(stemmer, "string", useArrow=True)("term"))
        )
        rules = self.rules.filter(isnull("term")).unionByName(stems)
        return replace(self, rules=rules, only_drops=False)

    @property
    def _can_broadcast(self) -> bool:
        return estimate_size_bytes(self.rules) <= self.broadcast_bytes

    def _split(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `words`, using two projections so the regex runs only once."""
        normalized = normalize_for_splitting(col("text"))
        tokenized = texts.withColumn("words", split_words(normalized)).drop("text")
        words = drop_last(col("words"), self.footer_words)
        return tokenized.withColumn(
            "words", F.filter(words, is_ascii) if self.ascii_only else words
        )

    def _apply_rules(self, words: DataFrame) -> DataFrame:
        """Add the `term` for each `word`, or null if the word is dropped."""
        rules = self.rules.withColumn("_has_rule", lit(True))
        if self._can_broadcast:
            joined = words.join(broadcast(rules), "word", "left")
        else:
            joined = join_dimension(words, rules, "word")
        term = when(col("_has_rule"), col("term")).otherwise(col("word"))
        return joined.select(*words.columns, term.alias("term"))

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """Return one row per retained `word`, with its `term` and all input columns but `text`."""
        # With a plain explode, Spark adds an empty-array filter that evaluates the split again.
        words = (
            self._split(texts).withColumn("word", explode_outer("words")).drop("words")
        )
        return self._apply_rules(words).dropna(subset="term")

    def term_lists(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with a `terms` array in text order. Input rows must be distinct.

        A short drop-only list is inlined into the plan as a literal set. Spark has no constant-time
        map lookup inside array functions, so other broadcastable rules are applied to Arrow batches,
        which avoids a shuffle. Otherwise the words are exploded, joined to the rules and collected
        back in their original order.
        """
        other_cols = texts.drop("text").columns
        words = self._split(texts)
        if self._can_broadcast:
            drop_rules = self.rules.take(_MAX_LITERALS) if self.only_drops else []
            if 0 < len(drop_rules) < _MAX_LITERALS:
                terms = F.filter(
                    "words", lambda word: ~word.isin([rule.word for rule in drop_rules])
                )
                return words.select(*other_cols, terms.alias("terms"))
            return self._rewrite_in_place(words.withColumnRenamed("words", "terms"))
        exploded = words.select(
            *other_cols, posexplode_outer("words").alias("_place", "word")
        )
        terms = self._apply_rules(exploded)
        indexed_terms = collect_list(
            when(col("term").isNotNull(), struct("_place", "term"))
        )
        return terms.groupBy(other_cols).agg(
            sort_array(indexed_terms)["term"].alias("terms")
        )

    def _rewrite_in_place(self, words: DataFrame) -> DataFrame:
        rules = words.sparkSession.sparkContext.broadcast(
            to_single_batch(self.rules.toArrow())
        )

        def rewrite_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flat_words = batch["terms"].flatten()
                rule_idx = pc.index_in(flat_words, value_set=rules.value["word"])
                terms = pc.if_else(
                    rule_idx.is_valid(), rules.value["term"].take(rule_idx), flat_words
                )
                row_idx = pc.list_parent_indices(batch["terms"]).filter(
                    terms.is_valid()
                )
                term_arrays = to_list_array(
                    terms.drop_null(), np.bincount(row_idx, minlength=len(batch))
                )
                yield batch.drop_columns("terms").append_column("terms", term_arrays)

        return words.mapInArrow(rewrite_batches, words.schema)
