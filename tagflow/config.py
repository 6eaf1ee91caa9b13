"""Business rules and thresholds shared by all jobs."""

from dataclasses import dataclass

# Ingestion source of a log row.
SNOWBALL = "snowball"
REFRESH = "refresh"
CHART_SEED = "chart_seed"

# Minimum listener count for each popularity tier; anything below the lowest is niche.
TIER_MIN_LISTENERS = {"mega": 1_000_000, "major": 100_000, "mid": 10_000}
NICHE = "niche"
TIERS = (*TIER_MIN_LISTENERS, NICHE)

# Limits: minimum listeners per artist, minimum artists per tag pair, relative listener change
# treated as unchanged, maximum stored biography length, and biography embedding dimension.
MIN_LISTENERS = 100
MIN_PAIR_ARTISTS = 3
MAX_LISTENER_DRIFT = 0.10
MAX_BIO_CHARS = 2_000
EMBEDDING_DIMS = 768


@dataclass(frozen=True)
class CrawlSettings:
    """Settings for fetching and ingesting crawls.

    The time limit and page counts apply only to the fetcher. Ingestion records them in the ledger
    but reads every landed page.
    """

    run_time_limit_s: int = 7_200
    min_listeners: int = MIN_LISTENERS
    refresh_sample_size: int = 50
    listener_drift_pct: float = MAX_LISTENER_DRIFT
    top_artists_pages: int = 5
    top_tags_pages: int = 20
    artists_per_tag: int = 100


DEFAULT_CRAWL = CrawlSettings()
