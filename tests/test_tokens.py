from dataclasses import replace

import pytest

from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.sql import REVIEW_TOKENS
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import ModelSettings
from maltlens.sources.tables import Tables
from tests.support.awkward import FOOTER, NBSP
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_dataframe, records

# Synthetic review texts mapped to their expected terms.
TOKENIZATION_EXAMPLES = {
    f"Bright MALTS, 12oz pour; 7 of 100!{FOOTER}": "bright malt 12oz pour 100",
    f"Dry finish.{NBSP}1,204 charactersbo, May 9, 2021": "dry finish",
    f"It isn't off-white, didn't fade{FOOTER}": "white fade",
    f"pine pine pine{FOOTER}": "pine pine pine",
    f"Éclair CAFÉ{FOOTER}": "Éclair cafÉ",
    f"berries glasses glass boxes feet poured{FOOTER}": "berry glass glass box foot poured",
    f"axes bases oats its was{FOOTER}": "axis base oaf it",
    "one two three four five": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tokenizer(spark, handmade):
    return Tokenizer.for_lemmas(Tables(spark, handmade.folder))


def create_numbered_text_df(spark, texts):
    return create_dataframe(spark, "number int, text string", list(enumerate(texts)))


def tokenize_texts(tokenizer, texts_df):
    return [
        " ".join(row["terms"])
        for row in records(tokenizer.term_lists(texts_df).sort("number"))
    ]


def test_examples_produce_expected_terms(spark, tokenizer):
    assert tokenize_texts(
        tokenizer, create_numbered_text_df(spark, TOKENIZATION_EXAMPLES)
    ) == list(TOKENIZATION_EXAMPLES.values())


def test_word_lists_too_large_to_broadcast_produce_same_terms(handmade):
    join_tokenizer = replace(Tokenizer.for_lemmas(handmade.tables), broadcast_bytes=0)
    terms_df = join_tokenizer.term_lists(
        handmade.tables.read("beer_reviews").select("review_id", "text")
    )
    expected = {row["review_id"]: row["tokens"] for row in handmade.sql(REVIEW_TOKENS)}
    assert {
        row["review_id"]: " ".join(row["terms"]) for row in records(terms_df)
    } == expected


def test_ascii_only_drops_non_ascii_words(spark, tokenizer):
    texts_df = create_numbered_text_df(spark, [f"crème hops{FOOTER}"])
    assert tokenize_texts(replace(tokenizer, ascii_only=True), texts_df) == ["hop"]


def test_stemmer_is_applied_after_term_filtering(spark, tokenizer):
    texts_df = create_numbered_text_df(spark, ["the roasted feet", "roasting"])
    stemming_tokenizer = tokenizer.without_footer().with_stemmer(
        lambda term: term[:5], texts_df
    )
    assert tokenize_texts(stemming_tokenizer, texts_df) == ["roast foot", "roast"]


def test_weights_are_normalized_only_before_idf(spark, tokenizer):
    texts = [
        "hop hop citrus ale",
        "hop pine ale",
        "roast roast roast coffee ale",
        "coffee ale",
    ]
    rows = [
        {"beer_name": str(n), "avg_rating": "4", "text": text}
        for n, text in enumerate(texts)
    ]
    reviews_df = create_dataframe(spark, "beer_reviews", rows)
    corpus = Corpus.from_reviews(
        reviews_df, tokenizer.without_footer(), ModelSettings(min_reviews=1)
    )
    expected = [
        *((0, "hop", 0.417087), (0, "citrus", 0.374074)),
        *((1, "pine", 0.529021), (1, "hop", 0.294925)),
        *((2, "roast", 0.828816), (2, "coffee", 0.154020)),
        (3, "coffee", 0.361208),
        *((beer_id, "ale", 0.0) for beer_id in range(4)),
    ]
    assert_rows_equal(
        records(corpus.weights.select("beer_id", "term", "weight")), expected, 1e-6
    )
