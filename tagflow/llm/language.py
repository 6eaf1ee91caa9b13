"""Language identification at the document level and for spans within code-switched documents."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tagflow.llm.batches import (
    DEFAULT_SLICE_SIZE,
    with_arrow_columns,
    map_batches,
    lengths_to_offsets,
    to_valid_utf8,
)
from tagflow.llm.crf import LanguageModel, Words, sample_word_runs, fit
from tagflow.operators.skew import top_per_group
from tagflow.sources.scratch import write_scratch

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"

# The model is broadcast, and its weights take about 0.5 MB per language.
MAX_LANGUAGES = 256
MAX_TRAINING_BYTES = 256 * 1024 * 1024
LEXICON_MIN_DOCS = 4
_LOTS = 2**52
_SAMPLED = "label string, run string, word binary"


def train_language_model(
    labelled_docs: DataFrame,
    *,
    docs_per_language: int = 1000,
    runs_per_doc: int = 16,
    lexicon_words: int = 5000,
    steps: int = 120,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language identification model on documents with one language label each.

    The model is fitted on a hash-based sample of up to `docs_per_language` documents per label.
    Ids are only used as input to that hash. Executors read the sampled documents in full to build
    a lexicon of the `lexicon_words` most frequent words per language, and to sample `runs_per_doc`
    runs of consecutive words from anywhere in each text as training examples. Only the lexicons
    and the runs are collected to the driver.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no
    languages. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels, or if the runs
    and lexicons together exceed `MAX_TRAINING_BYTES`.
    """
    valid_docs = labelled_docs.select(
        col(label_column).cast("string").alias("label"),
        to_valid_utf8(text_column).alias("text"),
        pmod(xxhash64(id_column, text_column, lit(seed)), lit(_LOTS)).alias("draw"),
    ).filter(isnotnull("label") & col("text").rlike(HAS_LETTER))
    label_counts = valid_docs.groupBy("label").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")

    # Pre-filter by hash so that only a small oversample is shuffled, however common the language.
    oversample_size = 1.25 * docs_per_language + 50
    fractions = create_map(
        *(lit(x) for label, n in label_counts for x in (label, oversample_size / n))
    )
    candidates = valid_docs.filter(
        col("draw") / _LOTS < fractions.cast("map<string, double>")[col("label")]
    )
    sampled_docs = (
        top_per_group(candidates, ["label"], ["draw"], docs_per_language)
        .drop("rank")
        .distinct()
    )
    extract_fn = partial(_extract_words_and_runs, runs_per_doc=runs_per_doc)
    extracted = write_scratch(
        map_batches(sampled_docs.repartition("draw"), extract_fn, _SAMPLED)
    )
    doc_freqs = extracted.rows.dropna(subset="word").groupBy("label", "word").count()
    frequent_words = doc_freqs.filter(col("count") >= LEXICON_MIN_DOCS)
    lexicon = top_per_group(
        frequent_words, ["label"], [desc("count"), "word"], lexicon_words
    )
    training_data = write_scratch(
        extracted.rows.dropna(subset="run").unionByName(
            lexicon, allowMissingColumns=True
        ),
        size=F.sum(coalesce(octet_length("run"), length("word"))),
    )
    if (training_data.measured["size"] or 0) > MAX_TRAINING_BYTES:
        raise ValueError(
            "the sample is too large to fit on; draw fewer documents or runs"
        )
    runs, word_lists = (
        sorted(training_data.rows.select("label", name).dropna().collect())
        for name in ("run", "word")
    )
    extracted.discard()
    training_data.discard()
    return fit(runs, word_lists, steps, seed)


def _extract_words_and_runs(
    batches: Iterator[pa.RecordBatch], runs_per_doc: int
) -> Iterator[pa.RecordBatch]:
    """For each document, emit one row per distinct `word` and one row per sampled `run`."""
    for batch in batches:
        doc_batches = []
        for row in batch.to_pylist():
            words = Words.of([row["text"]])
            runs = pa.array(
                sample_word_runs(row["text"], words, runs_per_doc, row["draw"]),
                pa.string(),
            )
            distinct_words = words.spellings.unique().cast(pa.binary())
            columns = {
                "label": pa.repeat(row["label"], len(runs) + len(distinct_words)),
                "run": pa.concat_arrays(
                    [runs, pa.nulls(len(distinct_words), pa.string())]
                ),
                "word": pa.concat_arrays(
                    [pa.nulls(len(runs), pa.binary()), distinct_words]
                ),
            }
            doc_batches.append(pa.record_batch(columns))
        if doc_batches:
            yield from pa.Table.from_batches(doc_batches).combine_chunks().to_batches()


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict the language of every word and add per-document results, without a shuffle.

    `lang_pred` is the language with the largest expected share of the words, with ties broken by
    name, and `score` is that share. `lang_spans` lists the single-language spans as zero-based
    code point offsets. Null texts and texts without letters get `und`, a score of 0 and no spans,
    as do all texts if the model has no languages. Duplicate rows are preserved, and existing
    columns with these names are overwritten.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))
    return with_arrow_columns(
        docs,
        [to_valid_utf8(text_column)],
        lambda texts: _label_texts(
            texts.to_pylist(), LanguageModel(**model_broadcast.value)
        ),
        "lang_pred string, score double,"
        "lang_spans array<struct<start: int, end: int, lang: string>>",
        slice_size=DEFAULT_SLICE_SIZE * 4 // max(4, len(model.languages)),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose top language has a word share of at least `min_score`.

    Texts that are null, empty or contain no letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(to_valid_utf8(text_column).rlike(HAS_LETTER))
    packed = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    predictions = identify_languages(packed, model)
    return predictions.filter((col("score") > 0) & (col("score") >= min_score)).select(
        "row.*"
    )


def _label_texts(texts: list[str], model: LanguageModel) -> tuple:
    words = Words.of(texts)
    if not (model.languages and len(words.starts)):
        return [UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)
    languages = pa.array([*model.languages, UNDETERMINED])
    marginals = model.marginals(words)
    doc_offsets = lengths_to_offsets(words.counts)

    nonempty_docs = np.flatnonzero(words.counts)
    expected_counts = np.add.reduceat(
        marginals, doc_offsets[nonempty_docs], dtype=np.float64
    )
    doc_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    doc_labels[nonempty_docs] = expected_counts.argmax(axis=1)
    scores[nonempty_docs] = (
        expected_counts.max(axis=1) / expected_counts.sum(axis=1)
    ).round(5)

    word_labels = marginals.argmax(axis=1)
    span_bounds = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, doc_offsets)
    first_words = span_bounds[:-1]
    last_words = span_bounds[1:] - 1
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words].astype(np.int32),
            words.ends[last_words].astype(np.int32),
            languages.take(word_labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return (
        languages.take(doc_labels),
        scores,
        pa.ListArray.from_arrays(np.searchsorted(span_bounds, doc_offsets), spans),
    )
