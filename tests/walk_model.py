"""Sequential reference implementation used to validate the distributed discovery crawl."""

from tagflow.sources.responses import CrawlPages
from tests.rows import collect_dicts


def simulate_sequential_crawl(
    budget, seed_artists, seed_tags, artists_by_tag, documents
):
    tags, queued, emitted = list(seed_tags), {name.lower() for name in seed_artists}, {}

    def iter_candidates():
        yield from ((name, "chart_seed") for name in seed_artists)
        for tag in tags:
            new_artists = {}
            for name in artists_by_tag.get(tag, []):
                if name.lower() not in queued:
                    new_artists.setdefault(name.lower(), name)
            queued.update(new_artists)
            yield from ((name, tag) for name in new_artists.values())

    candidates = iter_candidates()
    while len(seed_artists) + len(emitted) < budget["max_new_artists"] and (
        candidate := next(candidates, None)
    ):
        if document := documents.get(candidate[0]):
            new_tags = [
                tag
                for tag in dict.fromkeys(document["tags"])
                if tag and tag not in tags
            ]
            tags += new_tags[: max(budget["max_tags"] - len(tags), 0)]
            emitted.setdefault(
                document["artist_name"].lower(), (document["artist_name"], candidate[1])
            )
    return list(emitted.values()), len(queued), len(tags)


def reference_crawl_outcomes(crawls_df, responses_df):
    """Return each crawl's ordered (artist, discovery tag) rows and queued artist and tag counts."""
    pages = CrawlPages.decode(responses_df)
    decoded = [
        collect_dicts(pages.seed_artists.orderBy("page", "pos")),
        collect_dicts(pages.seed_tags.orderBy("page", "pos")),
        collect_dicts(pages.tag_artists.orderBy("pos")),
        collect_dicts(pages.documents),
    ]
    expected = {}
    for budget in collect_dicts(crawls_df):
        seed_artists, seed_tags, edges, documents = (
            [row for row in rows if row["run_id"] == budget["run_id"]]
            for rows in decoded
        )
        artists_by_tag = {}
        for edge in edges:
            artists_by_tag.setdefault(edge["tag"], []).append(edge["artist_name"])
        expected[budget["run_id"]] = simulate_sequential_crawl(
            budget,
            [row["artist_name"] for row in seed_artists],
            [row["tag"] for row in seed_tags],
            artists_by_tag,
            {row["requested"]: row for row in documents},
        )
    return expected
