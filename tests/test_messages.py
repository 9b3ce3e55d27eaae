"""Message jobs: reference SQL, hashing checked by an independent MurmurHash3, classifiers."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quarry.plans import messages as P
from quarry.plans import messages_sql as S
from tests.helpers import assert_matches_sql, assert_same_rows, duck, rows_of


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str, b: int = 100) -> int:
    return murmur3_32(token.encode("utf-8")) % b


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.parse_labeled_messages, S.PARSE_LABELED_MESSAGES_SQL),
        (P.message_class_counts, S.MESSAGE_CLASS_COUNTS_SQL),
        (P.message_keyword_counts, S.MESSAGE_KEYWORD_COUNTS_SQL),
        (P.spam_positive_messages, S.SPAM_POSITIVE_MESSAGES_SQL),
        (P.profile_message_corpus, S.PROFILE_MESSAGE_CORPUS_SQL),
        (P.prepare_spam_corpus, S.PREPARE_SPAM_CORPUS_SQL),
        (P.message_clean_tokens, S.MESSAGE_CLEAN_TOKENS_SQL),
        (P.message_term_doc_freq, S.MESSAGE_TERM_DOC_FREQ_SQL),
        (P.message_top_terms_by_class, S.MESSAGE_TOP_TERMS_BY_CLASS_SQL),
        (P.message_length_profile, S.MESSAGE_LENGTH_PROFILE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, sf001, con, job, sql):
    assert_matches_sql(job(spark, sf001), con, sql)


def test_murmur_reference_values():
    # Published MurmurHash3 x86_32 test vectors (seed 0).
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 0x248BFA47
    assert murmur3_32(b"The quick brown fox jumps over the lazy dog", 0) == 0x2E4FF723


def _python_hashed(spark, tables_dir):
    rows = P.messages(spark, tables_dir).select("msg_id", "text").collect()
    out = []
    for r in rows:
        toks = [t for t in re.split(r"[ \t\n\x0b\f\r]", r.text.lower()) if t]
        for b, c in Counter(bucket(t) for t in toks).items():
            out.append((r.msg_id, b, c))
    return out


def test_hashed_counts_brute_force(spark, sf001):
    got = rows_of(P.message_hashed_counts(spark, sf001), ["msg_id", "bucket", "count"])
    assert_same_rows(got, _python_hashed(spark, sf001))


def test_tfidf_brute_force(spark, sf001):
    toks = rows_of(P.message_clean_tokens(spark, sf001), ["msg_id", "tokens"])
    d = len(toks)
    tf = {}
    for msg, ts in toks:
        for b, c in Counter(bucket(t) for t in ts).items():
            tf[(msg, b)] = c
    dfreq = Counter(b for (_, b) in tf)
    expected = [(m, b, c, c * math.log((d + 1) / (dfreq[b] + 1))) for (m, b), c in tf.items()]
    got = rows_of(P.message_tfidf_features(spark, sf001), ["msg_id", "bucket", "tf", "tfidf"])
    assert_same_rows(got, expected)


def test_dense_features_match_sparse_rows(spark, sf001):
    dense = {r.msg_id: r for r in P.write_message_features(spark, sf001).collect()}
    sparse = P.message_tfidf_features(spark, sf001).collect()
    for r in sparse[:500]:
        assert dense[r.msg_id].features[r.bucket] == pytest.approx(r.tfidf)
    counts = Counter(r.label_text for r in dense.values())
    order = sorted(counts, key=lambda k: (-counts[k], k))
    for r in list(dense.values())[:200]:
        assert r.label == order.index(r.label_text)
    assert all(len(r.features) == 100 for r in dense.values())


def test_chi_square_ranking(spark, sf001):
    top = P.message_chi_square_top_buckets(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    feats = P.write_message_features(spark, sf001).filter(F.col("label_text").isin("spam", "ham")).collect()
    # Pearson statistic of one bucket, by hand
    b = top[0].bucket
    table = Counter((r.features[b], r.label) for r in feats)
    values = sorted({v for v, _ in table})
    labels = sorted({lab for _, lab in table})
    n = len(feats)
    stat = 0.0
    for v in values:
        rv = sum(table[(v, lab)] for lab in labels)
        for lab in labels:
            cl = sum(table[(x, lab)] for x in values)
            e = rv * cl / n
            stat += (table[(v, lab)] - e) ** 2 / e
    assert top[0].statistic == pytest.approx(stat)
    assert top[0].dof == (len(values) - 1) * (len(labels) - 1)
    keys = [(r.p_value, -r.statistic, r.bucket) for r in top]
    assert keys == sorted(keys)


@pytest.mark.parametrize("fit", [P.fit_classify_messages_hashed, P.fit_spam_filter])
def test_classifiers_beat_threshold(spark, sf001, fit):
    res = fit(spark, sf001)
    acc = res.accuracy.first()
    ham_share = res.scored.agg(F.avg(1.0 - F.col("label"))).first()[0]
    assert acc.accuracy >= 0.90 and acc.accuracy > ham_share
    assert acc.accuracy_pct == pytest.approx(100 * acc.accuracy)
    probs = res.scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_split_is_disjoint_and_stable(spark, sf001):
    a = P.fit_classify_messages_hashed(spark, sf001).scored.select("msg_id")
    labelled = P.labelled_messages(spark, sf001)
    share = a.count() / labelled.count()
    assert 0.3 < share < 0.5
    again = P.labelled_messages(spark, sf001).repartition(3)
    from quarry.operators.sampling import train_test_split

    _, test2 = train_test_split(again, "msg_id", (0.6, 0.4), P.SPLIT_SEED)
    assert sorted(r.msg_id for r in test2.collect()) == sorted(r.msg_id for r in a.collect())


def test_parse_quarantine_and_rerun(spark, sf001, out_dir):
    acc, q = P.run_parse_labeled_messages(spark, sf001, out_dir)
    n_acc, n_q = acc.count(), q.count()
    total = P.messages(spark, sf001).count()
    assert n_acc + n_q == total
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"no_tab", "bad_class"}
    acc2, q2 = P.run_parse_labeled_messages(spark, sf001, out_dir)
    assert acc2.count() == n_acc and q2.count() == n_q


def test_prepare_corpus_outputs(spark, sf0001, out_dir):
    res = P.run_prepare_spam_corpus(spark, sf0001, out_dir)
    assert res.spam + res.ham == res.total
    assert spark.read.text(f"{out_dir}/spam").count() == res.spam
    assert spark.read.text(f"{out_dir}/ham").count() == res.ham
    assert spark.read.text(f"{out_dir}/all").count() == res.total


def test_profile_reports(spark, sf0001):
    prof = P.run_profile_message_corpus(spark, sf0001)
    assert sorted(rows_of(prof.label_counts)) == sorted(rows_of(prof.label_counts_sql))
    assert prof.positives.filter(F.col("label_double") <= 0).count() == 0
    assert prof.rejected.count() + prof.messages.count() == P.messages(spark, sf0001).count()


def test_java_split_rendering(spark):
    df = spark.createDataFrame(
        [(1, "ham\t a  b \x0b"), (2, "spam\t"), (3, "ham\tx   "), (4, "ham"), (5, "ham\t a  b \tmore")],
        "msg_id long, line string",
    )
    from quarry.operators.records import parse_labeled_lines
    from quarry.functions.strings import java_split, java_trim, render_list

    m = parse_labeled_lines(df, "line")
    got = {
        r.msg_id: (r.w, r.t)
        for r in m.select("msg_id", java_split("text", " ").alias("w"), render_list(F.transform(java_split("text", " "), lambda x: java_trim(x))).alias("t")).collect()
    }
    # a trailing vertical tab is not a space: it survives the split, then trimming empties it
    assert got[1] == (["", "a", "", "b", "\x0b"], "[, a, , b, ]")
    # a second tab starts a field that is ignored
    assert got[5] == (["", "a", "", "b"], "[, a, , b]")
    assert got[2] == ([], "[]")
    assert got[3] == (["x"], "[x]")
    assert got[4] == ([], "[]")


def test_odd_tables_run(spark, odd_dir):
    assert P.parse_labeled_messages(spark, odd_dir).count() >= 0
    assert P.message_tfidf_features(spark, odd_dir).count() >= 0


def test_parse_quarantines_null_and_odd_lines(spark, tmp_path):
    # made-up message lines, including a missing one
    rows = [(1, "spam\tbuy now"), (2, None), (3, " Ham \thi"), (4, "junk\tx"), (5, "no tab here")]
    df = spark.createDataFrame(rows, "msg_id long, line string").withColumn("received_at", F.current_timestamp())
    df.write.parquet(str(tmp_path / "sms_lines.parquet"))
    acc, q = P.parse_labeled_messages_split(spark, str(tmp_path))
    assert sorted((r.msg_id, r["class"]) for r in acc.collect()) == [(1, "spam"), (3, "ham")]
    assert sorted((r.msg_id, r.reason) for r in q.collect()) == [(2, "no_tab"), (4, "bad_class"), (5, "no_tab")]


def test_feature_writer_replaces_earlier_output(spark, sf0001, out_dir):
    first = P.run_write_message_features(spark, sf0001, out_dir).count()
    again = P.run_write_message_features(spark, sf0001, out_dir).count()
    assert first == again == P.messages(spark, sf0001).count()


def test_web_hosts_of_spam(spark, tmp_path):
    # Made-up messages; none of the hosts exist.
    lines = [
        ("spam", "Win at HTTP://www.Win-it.example/now or www.win-it.example."),
        ("spam", "see https://win-it.example, awww.not.example wwww.no http://nodot www..x..."),
        ("ham", "my page: www.win-it.example and www.only-ham.example"),
        ("spam", "http://a.b:80/x http://http://c.d www.www.e.f-www.g é.www.h.i"),
        ("other", "www.win-it.example"),
    ]
    rows = [(k, k, f"{c}\t{t}") for k, (c, t) in enumerate(lines)]
    table = spark.createDataFrame([*rows, rows[0]], "msg_id long, at long, line string")
    table.selectExpr("msg_id", "timestamp_seconds(at) AS received_at", "line").write.parquet(str(tmp_path / "sms_lines.parquet"))
    got = {r.host: (r.spam_messages, r.ham_messages, r.first_seen.second, r.last_seen.second) for r in P.spam_web_hosts(spark, str(tmp_path)).collect()}
    want = {"win-it.example": (2, 1, 0, 1), "a.b": (1, 0, 3, 3), "c.d": (1, 0, 3, 3), "www.e.f-www.g": (1, 0, 3, 3), ".x": (1, 0, 1, 1)}
    assert got == want
