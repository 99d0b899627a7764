"""Token, document and term weight queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from maltlens.operators.sizing import spread
from maltlens.plans.text import documents
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.preview import estimate_vocabulary
from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import Tables


def _concat_review_terms(
    tables: Tables, tokenizer: Tokenizer, output_col: str
) -> DataFrame:
    tokenized = tokenizer.term_lists(
        spread(tables.read("beer_reviews").select("review_id", "text"))
    )
    joined_terms = array_join("terms", " ")
    term_count = size("terms")
    return tokenized.select(
        "review_id", joined_terms.alias(output_col), term_count.alias(f"n_{output_col}")
    )


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lowercased words in order, without punctuation, footer or stop words."""
    tables = Tables(spark, data_dir)
    return _concat_review_terms(tables, Tokenizer.for_words(tables), "words")


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's model input tokens, with nouns lemmatized."""
    tables = Tables(spark, data_dir)
    return _concat_review_terms(tables, Tokenizer.for_lemmas(tables), "tokens")


def word_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the reviews with its lemma and frequency."""
    tables = Tables(spark, data_dir)
    word_counts = documents.count_word_frequencies(
        tables.read("beer_reviews"), Tokenizer.for_lemmas(tables)
    )
    return word_counts.withColumnRenamed("term", "lemma")


def build_beer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the bag-of-words document of each eligible beer."""
    tables = Tables(spark, data_dir)
    tokenizer = Tokenizer.for_lemmas(tables)
    return documents.build_documents(
        tables.read_reviews(), tokenizer, create_scratch_folder(spark)
    )


def stemmed_beer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stem counts for every beer, aggregated across styles."""
    tables = Tables(spark, data_dir)
    stem_counts = documents.count_terms_across_styles(
        tables.read("beer_reviews"), Tokenizer.for_stems(tables)
    )
    return stem_counts.withColumnRenamed("term", "stem")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms with their inverse document frequencies."""
    return Corpus.from_tables(Tables(spark, data_dir)).vocabulary


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary, with counts accurate to within 1/100,000 of the total token count."""
    tables = Tables(spark, data_dir)
    return estimate_vocabulary(
        tables.read("beer_reviews"), Tokenizer.for_lemmas(tables)
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each vocabulary term in each eligible beer's document."""
    return Corpus.from_tables(Tables(spark, data_dir)).weights
