"""The indexed store returns what a scan returns, from fewer files. Review texts are made up."""

from __future__ import annotations

import random
import re
import tempfile

import pytest

from revlens.operators.browse import search_reviews
from revlens.sources.index import ReviewIndex, _file_filters


@pytest.fixture(scope="module")
def reviews(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [" ".join(word() for _ in range(6)) for _ in range(400)] + ["Ünüsual ÄRGER 😀 here", "", "ab", None]
    return spark.createDataFrame([(i, f"r{i}", t) for i, t in enumerate(texts)], "id long, review_id string, text string")


@pytest.fixture(scope="module")
def index(spark, reviews):
    return ReviewIndex(spark, tempfile.mkdtemp(prefix="revlens-index-")).build(reviews, rows_per_file=20)


def test_search_skips_files_and_finds_the_same(reviews, index):
    texts = [r.text for r in reviews.limit(3).collect()]
    read = 0
    for query in [texts[0][3:12], texts[1][:8].upper(), "ärger 😀", "nowhere", "a", "", "a.c", texts[2]]:
        want = {r.id for r in search_reviews(reviews, query).collect()}
        assert {r.id for r in search_reviews(index.candidates(query), query).collect()} == want
        files = index.files_with(query)
        read += len(files or [])
        assert (files is None) == (len(query) < 3)
    assert index.files_with("nowhere") == [] and read < 20


def test_look_up_reads_the_partitions_of_its_ids(spark, reviews, index):
    found = index.look_up(spark.createDataFrame([("r5",), ("r5",), ("no",)], "review_id string"))
    assert [r.id for r in found.collect()] == [5]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in re.search(r"PartitionFilters: \[([^]]*)", plan).group(1)
    assert index.build(reviews.limit(0)).reviews().count() == reviews.count()


def test_filters_sort_no_repeated_strings(index):
    """Sorting comes after the strings of a file were made distinct."""
    plan = _file_filters(index.reviews())._jdf.queryExecution().sparkPlan().toString()
    bitmaps = plan[plan.index("bitmap_construct_agg"):]
    assert re.search(r"HashAggregate\(keys=\[name#\d+L, place#\d+L\], functions=\[\]", bitmaps)
