"""The distributed fetch with an injected transport: one request per URL, bounded retries."""

import sys

from pyspark import cloudpickle

from jsonweave.sources import fetch as fx


def fake_transport(url, timeout):
    # An invented API: 'flaky' URLs fail twice with 503, 'slow' ones always time out.
    import os
    if "flaky" in url:
        marker = url[len("fixture://"):].replace("/flaky/", "/flaky-") + ".tries"
        tries = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(tries + 1))
        if tries < 2:
            return 503, None, "HTTP 503"
    if "slow" in url:
        return None, None, f"read timeout after {timeout:g}s"
    if "missing" in url:
        return 404, '{"detail":"Not found."}', "HTTP 404"
    return 200, '{"url": "%s"}' % url, None


def test_fetch_each_url_once_with_retries(spark, workdir):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tag = workdir.lstrip("/")
    urls = [f"fixture:///{tag}/ok/{i}" for i in range(40)] * 3
    urls += [f"fixture:///{tag}/flaky/1", f"fixture:///{tag}/slow/1", f"fixture:///{tag}/missing/1", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = fx.fetch(df, fake_transport, partitions=4, retries=3, backoff=0.0).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r["url"], []).append(r)
    assert len(by_url) == 43
    assert all(len(v) == 1 and v[0]["status"] == 200 for k, v in by_url.items() if "/ok/" in k)
    flaky = sorted(by_url[f"fixture:///{tag}/flaky/1"], key=lambda r: r["fetched_at"])
    assert [r["status"] for r in flaky] == [503, 503, 200]
    assert len(by_url[f"fixture:///{tag}/slow/1"]) == 4
    missing = by_url[f"fixture:///{tag}/missing/1"]
    assert len(missing) == 1 and missing[0]["status"] == 404


def always_ok(url, timeout):
    # An invented API that answers every URL with a small JSON body.
    return 200, '{"ok": true}', None


def test_fetch_job_requests_each_url_once(spark, sf0001, workdir):
    import os

    from pyspark.sql import functions as F

    from jsonweave import jobs

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = os.path.join(workdir, "fetched")
    rows = jobs.fetch_urls(spark, sf0001, out=out, transport=always_ok)
    listed = jobs.listing_entries(spark, sf0001).select("url").distinct()
    assert rows.groupBy("url").count().where(F.col("count") > 1).count() == 0
    assert listed.join(rows, "url", "left_anti").count() == 0
    assert rows.where(F.col("status") != 200).count() == 0
    again = jobs.fetch_urls(spark, sf0001, out=out, transport=always_ok)
    assert again.count() == rows.count()
