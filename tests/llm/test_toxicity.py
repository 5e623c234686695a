"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

from __future__ import annotations

import zlib
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from farewatch.llm import queries
from farewatch.llm.deobfuscation import (
    Decoder,
    _ngram_indices,
    build_lattice,
    train_char_model,
)
from farewatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
ROWS = [(n, (prose if n % 5 else insulting)(n, 20 + n % 90)) for n in range(400)]
TOXICITY_LABELS = {doc_id: int(doc_id % 5 == 0) for doc_id, _ in ROWS}


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus with 100 duplicates of one toxic text and some invalid labels."""
    duplicates = [
        (1000 + n, insulting("copied", 30) + " daffodil meadow") for n in range(100)
    ]
    labels = [
        *TOXICITY_LABELS.items(),
        *[(n, 1) for n, _ in duplicates],
        (None, 1),
        (1, None),
        (2, 7),
        (-5, 1),
    ]
    docs = documents(spark, [*ROWS, *duplicates, (3, None), (2000, "good")])
    return train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("1d10t", "idiot"),
        ("You L0$3R!!", "you loser!!"),
        ("an id!ot, 5tup1d.", "an idiot, stupid."),
        ("t r a s h", "trash"),
        ("the m.o.r.o.n there", "the moron there"),
        ("stuuuupiiid looooser", "stupid loser"),
        ("tr444sh l-0-s-3-r", "trash loser"),
        ("trrash ttrraasshh tr.ash, t  r  a  s  h", "trash trash trash, trash"),
        ("daffodil idiot.loser", "daffodil idiot.loser"),
        ("in 2024, 1 2 3 for $50", "in 2024, 1 2 3 for $50"),
        ("trash1 good ÄÖ 漢字", "trash1 good äö 漢字"),
    ],
)
def test_restores_obfuscated_words_and_preserves_other_text(model, disguised, restored):
    assert Decoder(model.letters).restore(disguised) == restored


@pytest.mark.parametrize(
    "stretch", ["ttrr44$h", "1d|0t.l0s3r", "s t  u-p_1 d", "m00ronn", "éé6x"]
)
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def path_cost(path):
        decoded = "".join(candidate for candidate, _ in path)
        return (
            sum(cost for _, cost in path)
            + model.letters[_ngram_indices([decoded])].sum()
        )

    best_path = min(product(*build_lattice(stretch)), key=path_cost)
    assert Decoder(model.letters).decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_score_is_monotonic_in_insult_count(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    trained_model = queries.train_toxicity_with_holdout(spark, docs, sample_dir)
    scores = trained_model.scorer()(
        [prose("long", 600) + " idiot" * count for count in range(5)]
    )
    assert (
        min(trained_model.weights[1:]) >= 0
        and scores == sorted(scores)
        and scores[0] < scores[1]
    )


def test_markers_are_not_limited_by_word_length_or_count(spark):
    slurs = [
        "".join(letters) * 22 for letters in permutations("bcdfghjklmnpqsvwxyz", 3)
    ]
    toxic_texts = [" ".join(f"{prefix} {slur}" for slur in slurs) for prefix in "aeiou"]
    clean_texts = [prose(n, 30_000) for n in range(30)]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(35)], LABEL_SCHEMA
    )
    markers = train_toxicity_model(
        documents(spark, list(enumerate(toxic_texts + clean_texts))), labels_df
    ).markers
    assert len(slurs) > 5_000 and {f"{slur} " for slur in slurs} <= set(markers)


def test_drop_toxic_always_keeps_null_and_empty_texts(spark, model):
    always_toxic_model = ToxicityModel(model.letters, {}, (9.0, 0.0, 0.0, 0.0))
    docs = documents(spark, [(1, None), (2, ""), (3, "fine")])
    assert to_sorted_tuples(drop_toxic(docs, always_toxic_model), "doc_id") == [
        (1,),
        (2,),
    ]


def test_obfuscated_insults_score_like_plain_insults(model):
    template = prose("frame", 40) + " {} " + prose("end", 20)
    texts = [
        "idiot loser trash",
        "1d10t l o s e r traaaash",
        "daffodil meadow",
        "trashiest",
    ]
    plain_score, obfuscated_score, *clean_scores = model.scorer()(
        [template.format(text) for text in texts]
    )
    assert min(
        plain_score, obfuscated_score
    ) >= THRESHOLD and plain_score == pytest.approx(obfuscated_score, abs=0.01)
    assert max(clean_scores) < 0.1


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    clean_df = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2)
    )
    toxic_df = with_clashing_columns(documents(spark, [(1, insulting("new", 50))]))
    assert to_sorted_tuples(
        drop_toxic(clean_df.union(toxic_df), model)
    ) == to_sorted_tuples(clean_df)
    scores = to_sorted_tuples(clean_df.select(model.score(F.col("text"))).distinct())
    assert len(scores) == 1 and 0 <= scores[0][0] < 0.1


def test_duplicate_rows_do_not_displace_toxic_rows_from_training_sample(spark):
    docs = documents(spark, [*ROWS, *[ROWS[1]] * len(ROWS)])
    labels_df = spark.createDataFrame(list(TOXICITY_LABELS.items()), LABEL_SCHEMA)
    scorer = train_toxicity_model(docs, labels_df, labelled_rows=len(ROWS)).scorer()
    toxic_score, clean_score = scorer([insulting("new", 50), prose("new", 50)])
    assert toxic_score >= THRESHOLD > clean_score


def test_char_model_counts_every_text_regardless_of_partitioning(spark):
    docs = documents(spark, [*ROWS[:30], *enumerate(EDGE_CASE_TEXTS)])
    baseline = train_char_model(docs.coalesce(1))
    assert (baseline == train_char_model(docs.repartition(5))).all()
    assert (baseline != train_char_model(docs.filter("doc_id != 29"))).any()


def test_holdout_rows_are_predicted_without_label_leakage(spark, tmp_path):
    holdout_ids = {n for n in TOXICITY_LABELS if zlib.crc32(str(n).encode()) % 3 == 1}
    flipped_labels = {
        n: 1 - label if n in holdout_ids else label
        for n, label in TOXICITY_LABELS.items()
    }
    result_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, ROWS, flipped_labels, [])
    )
    expected = [(n, n in holdout_ids, label) for n, label in TOXICITY_LABELS.items()]
    assert to_sorted_tuples(result_df, "doc_id", "held_out", "predicted") == sorted(
        expected, key=repr
    )


def test_holdout_recall_and_false_positive_rate_on_sample_data(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    holdout_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
