"""Fingerprint encoders by their output, since names do not identify them reliably."""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import SparkSession

from tagflow.config import EMBEDDING_DIMS, MAX_BIO_CHARS
from tagflow.operators.vectors.embedding import Encoder, embed_text
from tagflow.schemas import INT, STRING, columns
from tagflow.sources.tables import create_literal_df

# Synthetic texts that expose how encoders differ on vocabulary, word order, case, digits, markup,
# whitespace, scripts and length. Changing any of them invalidates every recorded fingerprint.
PROBES = (
    "a",
    "rock",
    "A quartet from the north coast who play slow, loud songs about the sea.",
    "About the sea, slow songs from a loud quartet who play the north coast.",
    "FORMED in 1987; Re-Formed in 2004 & 2019 (three albums, 12 singles, no hits, no no no).",
    '  Her <b>second</b> record,\tjazz and hip-hop.\n<a href="https://example.org">Read more</a> ',
    "Chanteuse née à Orléans, Sängerin aus Gießen, cantante española.",
    "Группа из Казани играет фолк. Συγκρότημα από την Αθήνα.",
    "東京出身の電子音楽デュオ。서울의 밴드. فرقة موسيقية. संगीत 🎸",
    "?!",
    " ".join(f"Track {number} is new." for number in range(MAX_BIO_CHARS))[
        :MAX_BIO_CHARS
    ],
)

# Relative tolerance for matching fingerprints, since rounding differs between machines.
TOLERANCE = 1e-4

_PROJECTION_DIMS = 16


@dataclass(frozen=True)
class Fingerprint:
    """An encoder's name and a fixed low-dimensional projection of its probe embeddings."""

    name: str
    projections: list[list[float]]

    @classmethod
    def of(cls, spark: SparkSession, encoder: Encoder) -> "Fingerprint":
        """Fingerprint an encoder by embedding the probes in a Spark task, like any other text."""
        probes = create_literal_df(
            spark, list(enumerate(PROBES)), columns(number=INT, text=STRING)
        )
        embedded = sorted(
            probes.select("number", embed_text("text", encoder)).collect()
        )
        return cls(
            _name(encoder), project(np.array([row[1] for row in embedded])).tolist()
        )

    def matches(self, other: "Fingerprint") -> bool:
        """Return whether the two fingerprints agree on every probe, within `TOLERANCE`."""
        projections = np.array(self.projections)
        other_projections = np.array(other.projections)
        distances = np.linalg.norm(projections - other_projections, axis=1)
        return bool(
            (distances <= TOLERANCE * np.linalg.norm(projections, axis=1)).all()
        )


def project(vectors: np.ndarray) -> np.ndarray:
    """Apply a fixed random projection that approximately preserves relative distances."""
    random_bytes = hashlib.shake_128(b"directions").digest(
        EMBEDDING_DIMS * _PROJECTION_DIMS
    )
    return vectors @ (
        (np.frombuffer(random_bytes, np.int8).reshape(EMBEDDING_DIMS, -1) + 0.5) / 128
    )


def _name(encoder: Encoder) -> str:
    """Return the `name` attribute, or `module:name` of the function or class, for display only."""
    func = encoder.func if isinstance(encoder, partial) else encoder
    definition = func if hasattr(func, "__qualname__") else type(func)
    return str(
        getattr(encoder, "name", None)
        or f"{definition.__module__}:{definition.__qualname__}"
    )
