"""SentencePiece encoding with reproducibly sampled segmentations, and lossless decoding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from tagflow.llm.batches import with_arrow_columns, to_binary
from tagflow.llm.piece_lattice import SegmentationSampler, Vocabulary


def sample_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.2,
    seed: int = 0,
    *,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add one sampled segmentation of each full text as `ids`, along with a `lossless` flag.

    A small `alpha` gives varied segmentations, and a large one favours the most likely. Sampling
    depends only on the text, row key and `seed`, so it is deterministic across partitionings and
    retries; use a different seed per epoch. Texts are not normalised, and anything no piece covers
    uses byte fallback. `lossless` is true if the ids decode to the original text.

    Null and empty texts produce no ids. Null keys are treated like any other key, and duplicate
    rows get the same ids. Existing output columns are overwritten, and empty input returns no rows.
    `model_file` is only read on the driver.
    """
    if not 0 <= alpha <= 10:
        raise ValueError("alpha must lie between 0 and 10")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.load(model_file))
    )

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
        vocabulary = Vocabulary(**broadcast_vocab.value)
        ids = SegmentationSampler(vocabulary, alpha).sample(texts, seeds.to_numpy())
        return [ids, pc.equal(vocabulary.decode(ids), texts)]

    inputs = [to_binary(text_column), xxhash64(key_column, lit(seed))]
    return with_arrow_columns(
        docs, inputs, sample_batch, "ids array<int>, lossless boolean"
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode piece ids into `text_column`, overwriting the column if it exists.

    A null or empty list decodes to an empty string. Control, null and out-of-vocabulary ids are
    skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        vars(Vocabulary.load(model_file))
    )
    decoded_df = with_arrow_columns(
        df,
        [col(ids_column)],
        lambda ids: [Vocabulary(**broadcast_vocab.value).decode(ids)],
        f"`{text_column}` binary",
    )
    return decoded_df.withColumn(
        text_column, make_valid_utf8(col(text_column).cast("string"))
    )
