from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from headline_analytics.llm import quality_classifier as classifier
from headline_analytics.llm import quality_rules as rules


def _expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    n = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if n[window] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_a_plain_count(documents):
    ledger = rules.rule_ledger(documents).join(documents.select("doc_id", "text"), "doc_id").collect()
    assert len(ledger) > 60
    for row in ledger:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == _expected(row.text)


def test_policies_and_ablations_read_the_ledger(spark, documents):
    ledger = rules.rule_ledger(documents).cache()
    kept = ledger.where(rules.passes(F.col("failed"), rules.BASE_POLICY)).count()
    assert kept == ledger.where("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words").count()
    effect = {row.rule: row for row in rules.ablations(ledger, rules.BASE_POLICY).collect()}
    assert effect["too_few_words"].n_failed == ledger.where("n_words < 20").count()
    without = rules.Policy("trial", ("repeated_passages",))
    assert effect["too_few_words"].n_only_this == ledger.where(rules.passes(F.col("failed"), without)).count() - kept
    ledger.unpersist()


def test_filter_keeps_columns(documents, no_documents):
    kept = rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert 0 < kept.count() < documents.count()
    assert rules.keep_good(no_documents).count() == 0


def _quality_rows(spark):
    """Invented prose and junk with many symbols; every third document has no label."""
    good = [(i, f"plain words number {i} tell a short story about things " * 3, "a.example", f"p{i % 3}") for i in range(60)]
    bad = [(100 + i, f"buy### now$$$ {i} cheap*** deal%%% " * 8, "b.example" if i % 2 else None, None) for i in range(60)]
    rows = spark.createDataFrame([*good, *bad, (999, None, None, "p")], "id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, *_ in good + bad if i % 3] + [(None, None)], "id long, label int")
    return rows.select("id", "host", "path", classifier.text_traits("text").alias("traits")), labels


def test_classifier_on_documents_without_labels(spark):
    rows, labels = _quality_rows(spark)
    judged = {row.id: row for row in classifier.with_quality(rows, labels).collect()}
    assert len(judged) == 121
    assert all(row.kept == (i < 100) for i, row in judged.items() if i % 3 == 0 and i != 999)


def test_sparse_sites_lean_on_their_host(spark):
    rows = [("h", "many", 5.0)] * 200 + [("h", "few", -5.0), ("single", "few", -5.0)]
    priors = {(r.host, r.path): r.prior for r in classifier.site_priors(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.5).collect()}
    assert priors["h", "many"] > priors["h", "few"] > priors["single", "few"]


def test_classifier_without_labels_or_rows(spark):
    rows, labels = _quality_rows(spark)
    assert classifier.with_quality(rows, labels.where("false")).where("kept").count() == 121
    assert classifier.with_quality(rows.where("false"), labels).count() == 0


def test_pull_follows_how_much_sites_differ(spark):
    make = np.random.default_rng(5)

    def pulls(host_sd, path_sd):
        rows = []
        for h in range(40):
            of_host = make.normal(0, host_sd)
            for p in range(10):
                of_path = of_host + make.normal(0, path_sd)
                rows += [(str(h), str(p), float(of_path + make.normal(0, 1))) for _ in range(20)]
        site = classifier.site_priors(spark.createDataFrame(rows, "host string, path string, evidence double"), 0.5).first()
        return site.host_pull, site.path_pull

    alike, by_host, by_path = pulls(0, 0), pulls(1, 0), pulls(0, 1)
    assert min(alike) > 50
    assert by_host[0] < 3 and by_host[1] > 50
    assert by_path[1] < 3 and by_path[0] > 15


def test_own_evidence_stays_out_of_the_prior(spark):
    rows, labels = _quality_rows(spark)
    judged = classifier.with_quality(rows, labels).collect()
    share = (labels.where("label = 1").count() + 1) / (labels.dropna().count() + 2)
    good = lambda r: 1 / (1 + math.exp(-r.evidence - math.log(share / (1 - share))))
    site = classifier.site_priors(classifier.with_quality(rows, labels).select("host", "path", "evidence"), share).first()
    mean = lambda values, pull, above: (sum(values) + pull * above) / (len(values) + pull)
    for row in judged[::10]:
        others = [r for r in judged if r.id != row.id and r.host == row.host]
        of_host = mean([good(r) for r in others], site.host_pull, share)
        expected = mean([good(r) for r in others if r.path == row.path], site.path_pull, of_host)
        assert math.isclose(row.prior, expected, rel_tol=1e-9)
