"""Migrate the vector table to a different encoder.

Vectors from different encoders are not comparable, so every row is either re-embedded or removed.
The table and its encoder metadata are replaced atomically, so readers never see a mix of encoders.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagflow.functions.times import instant
from tagflow.operators.skew import auto_salted_join
from tagflow.operators.vectors.embedding import Encoder, with_embedding
from tagflow.operators.vectors.fingerprint import Fingerprint
from tagflow.operators.vectors.recovery import LOST, recover_biographies
from tagflow.plans.embeddings import EncoderRecord, quarantine_vectors
from tagflow.plans.warehouse import Warehouse
from tagflow.sources.scratch import write_scratch


def migrate_embeddings(
    warehouse: Warehouse,
    clean: DataFrame,
    log: DataFrame,
    clock: datetime,
    encoder: Encoder,
) -> DataFrame:
    """Re-embed every stored row and return the `origin` of each artist's biography.

    Rows whose biography cannot be recovered are moved unchanged to `warehouse.lost_vectors`. Each
    distinct text is encoded once, so identical texts get identical vectors even if the encoder is
    nondeterministic.
    """
    metadata = EncoderRecord(Fingerprint.of(warehouse.spark, encoder), made_all=True)
    stored = warehouse.embeddings.read()
    is_lost = col("origin") == LOST
    origins, texts = recover_biographies(stored, clean, log)
    unrecoverable = stored.join(origins.filter(is_lost), "artist_name", "left_semi")
    vectors = write_scratch(
        with_embedding(texts, encoder).select("bio_hash", "bio_embedding")
    )
    migrated = auto_salted_join(
        origins.filter(~is_lost), vectors.rows, ["bio_hash"], spread_by="artist_name"
    )

    quarantine_vectors(warehouse.lost_vectors, warehouse.embeddings, unrecoverable)
    timestamped = migrated.withColumn("embedded_at", instant(clock))
    warehouse.embeddings.replace(timestamped, properties=metadata.as_properties())
    vectors.discard()
    return origins.select("artist_name", "origin")
