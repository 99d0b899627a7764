"""Single-process reference text model, using counters, a dense matrix and NumPy's full SVD."""

import re
import string
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np

from maltlens.plans.text.tokens import PLURAL_SUFFIX_RULES
from maltlens.sources.schemas import BEER_KEY
from tests.support.compare import assert_top_k, assert_rows_equal

WORD_PATTERN = re.compile(
    f"[^{re.escape(string.punctuation + string.whitespace)}\xa0]+"
)


class ReferenceTokenizer:
    def __init__(self, dataset):
        self.ignored = {row["word"] for row in dataset.rows("stop_words")} | {
            *map(str, range(100))
        }
        self.nouns = set()
        self.irregular = defaultdict(list)
        self.lemmas = {}
        for row in dataset.rows("noun_lexicon"):
            self.nouns.add(row["noun"])
            for form in row["irregular_forms"] or []:
                self.irregular[form].append(row["noun"])

    def lemma(self, word):
        if word not in self.lemmas:
            regular_forms = [
                word.removesuffix(a) + b
                for a, b in PLURAL_SUFFIX_RULES
                if word.endswith(a)
            ]
            candidates = self.nouns.intersection(
                [word, *self.irregular.get(word, regular_forms)]
            )
            self.lemmas[word] = min(sorted(candidates), key=len, default=word)
        return self.lemmas[word]

    def bag(self, texts, footer=5):
        token_lists = (
            WORD_PATTERN.findall((text or "").encode().lower().decode())
            for text in texts
        )
        words = (word for tokens in token_lists for word in tokens[: -footer or None])
        return Counter(self.lemma(word) for word in words if word not in self.ignored)


def nulls_first_key(key):
    return [(part is not None, part) for part in key]


def group_by_beer(reviews):
    groups = defaultdict(list)
    for review in reviews:
        groups[tuple(review[name] for name in BEER_KEY)].append(review)
    return groups


def is_eligible(reviews):
    raw_ratings = [(review["avg_rating"] or "").strip(" ") for review in reviews]
    ratings = [
        float(text) for text in raw_ratings if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
    ]
    return len(reviews) > 20 and bool(ratings) and round(fmean(ratings), 9) >= 3


def l2_normalize(vectors):
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms >= 1e-9)


def compute_truncated_svd(matrix, rank):
    _, sigma, vt = np.linalg.svd(matrix, full_matrices=False)
    rank = min(rank, int(np.sum(sigma > 1e-9 * sigma.max(initial=0))))
    signs = [np.sign(row[np.abs(row).round(12).argmax()]) for row in vt[:rank]]
    return sigma[:rank], vt[:rank].T * signs


def compute_pairwise_cosines(vectors, ids=None):
    """Return each row's cosine similarity to every other row, as `{id: {other_id: cosine}}`."""
    ids = range(len(vectors)) if ids is None else ids
    similarities = (l2_normalize(vectors) @ l2_normalize(vectors).T).tolist()
    return {
        a: {b: c for b, c in zip(ids, row) if b != a}
        for a, row in zip(ids, similarities)
    }


def cells(matrix):
    return [
        (row, column, float(value)) for (row, column), value in np.ndenumerate(matrix)
    ]


class ReferenceModel:
    """Beers, vocabulary, TF-IDF weights and the truncated SVD `weights ~ p * sigma @ q.T`."""

    def __init__(
        self, reviews, tokenizer, include_all_beers=False, terms=7500, rank=500
    ):
        self.tokenizer = tokenizer
        self.reviews = group_by_beer(reviews)
        keys = [
            key
            for key, group in self.reviews.items()
            if include_all_beers or is_eligible(group)
        ]
        self.beers = sorted(
            keys,
            key=lambda key: nulls_first_key(
                key[3:] + key if include_all_beers else key
            ),
        )
        bags = [self.bag_of(key) for key in self.beers]
        term_counts = Counter()
        doc_freqs = Counter(term for bag in bags for term in bag)
        for bag in bags:
            term_counts.update(bag)
        self.terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
            :terms
        ]
        self.columns = {term: column for column, term in enumerate(self.terms)}
        self.idf = np.log(
            [(len(bags) + 1) / (doc_freqs[term] + 1) for term in self.terms]
        )
        self.weights = np.array([self.weigh(bag) for bag in bags])
        self.sigma, self.q = compute_truncated_svd(
            self.weights, min(rank, len(bags) // 2)
        )
        self.p = self.weights @ self.q / self.sigma

    def bag_of(self, key):
        return self.tokenizer.bag(review["text"] for review in self.reviews[key])

    def weigh(self, bag):
        counts = np.zeros(len(self.terms))
        for term in bag.keys() & self.columns.keys():
            counts[self.columns[term]] = bag[term]
        return l2_normalize(counts) * self.idf

    def fold_in(self, bags):
        weighted = ((name, self.weigh(bag)) for name, bag in bags.items())
        return {name: row @ self.q / self.sigma for name, row in weighted if row.any()}

    def cosines_with_beers(self, vectors):
        beer_vectors = l2_normalize(self.p)
        unit_vectors = {
            name: l2_normalize(vector)
            for name, vector in vectors.items()
            if l2_normalize(vector).any()
        }
        return {
            name: dict(enumerate(beer_vectors @ vector))
            for name, vector in unit_vectors.items()
        }

    def top_terms(self, beer_id, num_terms):
        row = self.weights[beer_id]
        ranked = sorted(
            (-round(row[column], 9), self.terms[column]) for column in row.nonzero()[0]
        )
        return [term for _, term in ranked[:num_terms]]

    def assert_neighbour_columns(self, rows):
        scores = compute_pairwise_cosines(self.p)
        neighbours = [
            (r["beer_id"], rank, r[f"similar{rank}"])
            for r in rows
            for rank in range(1, 6)
        ]
        assert_top_k(
            [(a, n, b, scores[a][b]) for a, n, b in neighbours if b is not None],
            scores,
            5,
        )

    def assert_serving_table(self, rows):
        expected = [
            (beer_id, *key, *(self.top_terms(beer_id, 7) + [""] * 7)[:7])
            for beer_id, key in enumerate(self.beers)
        ]
        actual = [{k: v for k, v in row.items() if "similar" not in k} for row in rows]
        assert_rows_equal(actual, expected)
        self.assert_neighbour_columns(rows)
