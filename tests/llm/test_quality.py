import numpy as np
import pytest
from pyspark.sql.functions import avg, col, format_string

from tabflow.llm.quality import SiteQualityRates, score_documents, parse_url_site
from tabflow.sources.frames import read_dataset
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
SOURCE_GROUP_COLUMNS = "source", "lang"


def test_classifies_held_out_documents_accurately(spark, small_dir):
    docs, labels = (
        read_dataset(spark, small_dir, name) for name in ("documents", "labels")
    )
    scored = score_documents(
        docs, labels.filter("doc_id % 3 > 0"), *map(col, SOURCE_GROUP_COLUMNS)
    )
    held_out = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.15


def test_ambiguous_text_score_follows_site_rate_weighted_by_sample_size(table):
    # Synthetic sites: one clean, one spam, one with both a clean and a spam path, and one with a single spam page.
    site_specs = [
        ("clean/a", 1, 60),
        ("spam/a", 0, 40),
        ("mixed/docs", 1, 30),
        ("mixed/ads", 0, 30),
        ("tiny/a", 0, 1),
    ]
    rows, labels = [], []
    for site, label, count in site_specs:
        for _ in range(count):
            labels.append((len(rows), label))
            rows.append(
                (
                    len(rows),
                    generate_text(50, len(rows)) if label else "BUY!! NOW!! " * 25,
                    site,
                )
            )
    ambiguous_doc_ids = {}
    for site in [
        "clean/a",
        "spam/a",
        "mixed/docs",
        "mixed/ads",
        "tiny/a",
        "new/a",
        "clean/new",
        "spam/new",
    ]:
        labels.append((len(rows), len(rows) % 2))
        ambiguous_doc_ids[site] = len(rows)
        rows.append((len(rows), generate_text(25, 0) + " BUY!! NOW!!" * 12, site))
    docs = table("doc_id long, text string, place string", rows)
    scored = score_documents(
        docs,
        table(LABELS_SCHEMA, labels),
        *parse_url_site(format_string("https://www.%s/page", "place"))
    )
    prob_by_doc = dict(collect_sorted_rows(scored, "doc_id", "probability"))
    prob_by_site = {
        site: prob_by_doc[doc_id] for site, doc_id in ambiguous_doc_ids.items()
    }
    assert (
        prob_by_site["spam/a"]
        < prob_by_site["tiny/a"]
        < prob_by_site["new/a"]
        < prob_by_site["clean/a"]
    )
    assert prob_by_site["mixed/ads"] < 0.2 and prob_by_site["mixed/docs"] > 0.8
    assert (
        prob_by_site["spam/new"] <= prob_by_site["new/a"] <= prob_by_site["clean/new"]
    )


def test_fit_recovers_prior_strengths_from_simulated_sites(table):
    rng, rows = np.random.default_rng(0), []
    for host, host_rate in enumerate(rng.beta(0.7 * 10, 0.3 * 10, 400)):
        for path, path_rate in enumerate(
            rng.beta(host_rate * 20, (1 - host_rate) * 20, 4)
        ):
            rows += [
                ({"host": str(host), "path": str(path)}, float(is_good))
                for is_good in rng.random(25) < path_rate
            ]
    site_rates = SiteQualityRates.fit(
        table("site struct<host: string, path: string>, own double", rows)
    )
    assert (
        site_rates.global_rate,
        site_rates.host_prior,
        site_rates.path_prior,
    ) == pytest.approx((0.7, 10, 20), rel=0.25)


def test_parse_url_site_extracts_host_and_first_directory(table):
    urls = table(
        "url string",
        [
            "https://WWW.Example.org/en/1?x=2",
            "http://a.example.org/page",
            "not a url",
            None,
        ],
    )
    expected = [
        ("example.org", "en"),
        ("a.example.org", ""),
        (None, None),
        (None, None),
    ]
    assert urls.select(*parse_url_site("url")).collect() == expected


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(6, 1), (7, None), (None, 0), (8, 5)],
        [(6, 1), (7, 1), (4, 1), (4, 0), (1, 1)],
    ],
)
def test_scores_edge_case_rows_with_missing_invalid_or_conflicting_labels(
    odd_docs, cluttered, labels
):
    scored = score_documents(
        odd_docs, cluttered(LABELS_SCHEMA, labels), *map(col, SOURCE_GROUP_COLUMNS)
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in scored], [row[:1] for row in EDGE_CASE_TEXTS]
    )
    assert len({row for row in scored if row.doc_id == 7}) == 1
    for row in scored:
        assert (row.probability == 0) == (row.doc_id in (1, 2, 3))
        assert row.kept or row.doc_id not in (6, 7)
        assert labels or row.probability in (0, 0.5)


def test_empty_input_returns_no_rows(no_docs, table):
    assert (
        score_documents(
            no_docs, table(LABELS_SCHEMA, [(1, 1)]), *map(col, SOURCE_GROUP_COLUMNS)
        ).collect()
        == []
    )
