"""The command line lists runnable jobs only."""

from __future__ import annotations

from mediaseam.__main__ import available_jobs, main


def test_job_listing(capsys):
    jobs = available_jobs()
    for name in ("top_studios", "scrape_round", "stream_fetch_routing", "similar_titles_by_genre", "catalog_build"):
        assert name in jobs
    for helper in ("catalog", "catalog_docs", "current_catalog", "publish_catalog_jdbc"):
        assert helper not in jobs
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs) and all(len(line.split()) > 1 for line in out)
