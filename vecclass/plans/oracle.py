"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant computes, over views named after the tables (``train_points``,
``query_points``, ``train_lines``, ...), the result of the job of the same name
in :mod:`vecclass.plans.tables` or :mod:`vecclass.plans.text`.  The SQL is a
brute-force restatement (every pair is compared), written independently of the
Spark plans, and tests run both and compare.  ``ORACLE_SQL`` maps job names to it.
"""

from __future__ import annotations

# A vector is valid when non-null with 28 elements, all non-null and finite.
_VALID = (
    "features IS NOT NULL AND len(features) = 28 "
    "AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0"
)

# Training and query points: distinct rows, labelled (training) and valid.
_POINTS = f"""
tp AS (SELECT DISTINCT ON (point_id) * FROM train_points),
train AS MATERIALIZED (SELECT point_id AS id, label, features FROM tp WHERE label IS NOT NULL AND {_VALID}),
qp AS (SELECT DISTINCT ON (point_id) * FROM query_points),
queries AS MATERIALIZED (SELECT point_id AS id, label, features FROM qp WHERE {_VALID}),
truth AS (SELECT point_id AS id, label FROM qp WHERE label IS NOT NULL)
"""

# The five nearest training points of every query, by distance then training id.
_KNN5 = """
nb AS (
  SELECT q.id AS query_id, t.id AS train_id, t.label, list_distance(q.features, t.features) AS dist,
         row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, t.features), t.id) AS rank
  FROM queries q CROSS JOIN train t
  QUALIFY rank <= 5
),
votes AS (SELECT query_id, label, count(*) AS votes FROM nb GROUP BY query_id, label),
knn AS (
  SELECT query_id AS id, label AS prediction FROM votes
  QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, label) = 1
)
"""

# Class centroids: element-wise mean per training label.
_CENTROIDS = """
cent AS (
  SELECT label, max(n) AS n, list(m ORDER BY pos) AS centroid FROM (
    SELECT label, pos, avg(x) AS m, count(*) AS n
    FROM (SELECT label, unnest(features) AS x, unnest(range(28)) AS pos FROM train)
    GROUP BY label, pos)
  GROUP BY label
),
ncc AS (
  SELECT q.id, c.label AS prediction, list_distance(q.features, c.centroid) AS dist
  FROM queries q CROSS JOIN cent c
  QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, c.centroid), c.label) = 1
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


def _accuracy(pred: str) -> str:
    return f"""
SELECT count(*) FILTER (WHERE t.label = p.prediction) AS n_correct, count(*) AS n_total,
       CASE WHEN count(*) = 0 THEN 'NaN'::DOUBLE ELSE count(*) FILTER (WHERE t.label = p.prediction) / count(*) END AS accuracy
FROM truth t LEFT JOIN {pred} p ON t.id = p.id
"""


KNN_PREDICT_SQL = _with(_POINTS, _KNN5) + """
SELECT q.id AS point_id, q.label, k.prediction FROM queries q JOIN knn k ON q.id = k.id
"""

KNN_JOIN_SQL = _with(_POINTS, _KNN5) + "SELECT query_id, train_id, label, dist, rank::INTEGER AS rank FROM nb"

NEIGHBOR_VOTES_SQL = _with(_POINTS, _KNN5) + "SELECT query_id, label, votes FROM votes"

KNN_TIED_VOTES_SQL = _with(_POINTS, _KNN5) + """
SELECT query_id, max(votes) AS top_votes, count(*)::INTEGER AS n_tied, min(label) AS prediction
FROM (SELECT *, max(votes) OVER (PARTITION BY query_id) AS top FROM votes) WHERE votes = top
GROUP BY query_id HAVING count(*) >= 2
"""

PAIRWISE_DISTANCES_SQL = _with(_POINTS) + """
SELECT q.id AS query_id, t.id AS train_id, list_distance(q.features, t.features) AS dist
FROM queries q CROSS JOIN train t
"""

RANK_NEIGHBORS_SQL = _with(_POINTS) + """
SELECT q.id AS query_id, t.id AS train_id, t.label, list_distance(q.features, t.features) AS dist,
       row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, t.features), t.id)::INTEGER AS rank
FROM queries q CROSS JOIN train t
"""

KNN_ACCURACY_SQL = _with(_POINTS, _KNN5) + _accuracy("knn")

NCC_FIT_SQL = _with(_POINTS, _CENTROIDS) + "SELECT label, n, centroid FROM cent"

NCC_PREDICT_SQL = _with(_POINTS, _CENTROIDS) + """
SELECT q.id AS point_id, q.label, c.prediction, c.dist FROM queries q JOIN ncc c ON q.id = c.id
"""

NCC_ACCURACY_SQL = _with(_POINTS, _CENTROIDS) + _accuracy("ncc")

COMPARE_CLASSIFIERS_SQL = _with(_POINTS, _KNN5, _CENTROIDS) + f"""
SELECT 'knn' AS method, * FROM ({_accuracy("knn")})
UNION ALL
SELECT 'ncc' AS method, * FROM ({_accuracy("ncc")})
"""

CENTROID_DISTANCES_SQL = _with(_POINTS, _CENTROIDS) + """
SELECT q.id AS point_id, c.label, list_distance(q.features, c.centroid) AS dist FROM queries q CROSS JOIN cent c
"""

CENTROID_SEPARATION_SQL = _with(_POINTS, _CENTROIDS) + """
SELECT a.label AS label_a, b.label AS label_b, list_distance(a.centroid, b.centroid) AS dist
FROM cent a JOIN cent b ON a.label < b.label
"""

NEAREST_CENTROID_MARGIN_SQL = _with(_POINTS, _CENTROIDS) + """
SELECT id AS point_id,
       max(CASE WHEN r = 1 THEN label END) AS prediction, max(CASE WHEN r = 1 THEN d END) AS dist_1,
       max(CASE WHEN r = 2 THEN label END) AS second, max(CASE WHEN r = 2 THEN d END) AS dist_2,
       max(CASE WHEN r = 2 THEN d END) - max(CASE WHEN r = 1 THEN d END) AS margin
FROM (
  SELECT q.id, c.label, list_distance(q.features, c.centroid) AS d,
         row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, c.centroid), c.label) AS r
  FROM queries q CROSS JOIN cent c)
WHERE r <= 2 GROUP BY id
"""

CLASS_COUNTS_SQL = _with(_POINTS) + "SELECT label, count(*) AS n FROM train GROUP BY label"

CLASS_VECTOR_SUMS_SQL = _with(_POINTS) + """
SELECT label, max(n) AS n, list(s ORDER BY pos) AS sums FROM (
  SELECT label, pos, sum(x) AS s, count(*) AS n
  FROM (SELECT label, unnest(features) AS x, unnest(range(28)) AS pos FROM train) GROUP BY label, pos)
GROUP BY label
"""

CLASS_BALANCE_SQL = _with(_POINTS) + """
SELECT label, coalesce(nt, 0) AS n_train, coalesce(nq, 0) AS n_query,
       coalesce(nt, 0) / (SELECT count(*) FROM train) AS share_train,
       coalesce(nq, 0) / (SELECT count(*) FROM queries WHERE label IS NOT NULL) AS share_query
FROM (SELECT label, count(*) AS nt FROM train GROUP BY label)
FULL JOIN (SELECT label, count(*) AS nq FROM queries WHERE label IS NOT NULL GROUP BY label) USING (label)
"""

_STATS = """
stats AS (
  SELECT pos::INTEGER AS pos, min(x) AS min, max(x) AS max, avg(x) AS mean
  FROM (SELECT unnest(features) AS x, unnest(range(28)) AS pos FROM train) GROUP BY pos
)
"""

FEATURE_STATS_SQL = _with(_POINTS, _STATS) + "SELECT pos, min, max, mean FROM stats"

FEATURE_STATS_BY_CLASS_SQL = _with(_POINTS) + """
SELECT label, pos::INTEGER AS pos, min(x) AS min, max(x) AS max, avg(x) AS mean
FROM (SELECT label, unnest(features) AS x, unnest(range(28)) AS pos FROM train) GROUP BY label, pos
"""

FEATURE_DIMENSION_SQL = _with(_POINTS) + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE features IS NULL) AS n_null_features,
       min(len(features))::INTEGER AS min_len, max(len(features))::INTEGER AS max_len,
       count(*) FILTER (WHERE len(features) = 28) AS n_len_28
FROM tp
"""

VALIDATE_POINTS_SQL = _with(_POINTS) + """
SELECT point_id, label, reason IS NULL AS valid, reason FROM (
  SELECT point_id, label,
    CASE WHEN label IS NULL THEN 'null_label'
         WHEN features IS NULL THEN 'null_features'
         WHEN len(features) <> 28 THEN 'wrong_length'
         WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
         WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
    END AS reason
  FROM tp)
"""

KNN_FIT_SQL = _with(_POINTS) + "SELECT id AS point_id, label, features FROM train"

SCALE_VECTORS_SQL = _with(_POINTS) + """
SELECT point_id, label, list_transform(features, lambda x: x * 0.5) AS features FROM tp
"""

L2_NORMALIZE_SQL = _with(_POINTS) + """
SELECT point_id, label,
  list_transform(features, lambda x: x * (CASE WHEN nrm = 0 THEN 'NaN'::DOUBLE ELSE 1.0 / nrm END)) AS features
FROM (SELECT point_id, label, features,
             sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) AS nrm
      FROM tp WHERE {valid})
""".replace("{valid}", _VALID)

_NORMALIZE = """
SELECT p.id AS point_id, p.label,
  list(CASE WHEN s.max = s.min THEN 'NaN'::DOUBLE ELSE (p.features[s.pos + 1] - s.mean) / (s.max - s.min) END
       ORDER BY s.pos) AS features
FROM {points} p CROSS JOIN stats s
GROUP BY p.id, p.label
"""

MEAN_RANGE_NORMALIZE_SQL = _with(_POINTS, _STATS) + _NORMALIZE.replace("{points}", "train")

MEAN_RANGE_NORMALIZE_TEST_SQL = _with(_POINTS, _STATS) + _NORMALIZE.replace("{points}", "queries")

_BOTH = """
both_preds AS (
  SELECT 'knn' AS method, id, prediction FROM knn
  UNION ALL SELECT 'ncc' AS method, id, prediction FROM ncc
),
methods AS (SELECT * FROM (VALUES ('knn'), ('ncc')) m(method))
"""

PER_CLASS_ACCURACY_SQL = _with(_POINTS, _KNN5, _CENTROIDS, _BOTH) + """
SELECT m.method, t.label, count(*) AS n_total, count(*) FILTER (WHERE t.label = p.prediction) AS n_correct,
       count(*) FILTER (WHERE t.label = p.prediction) / count(*) AS recall
FROM methods m CROSS JOIN truth t LEFT JOIN both_preds p ON p.method = m.method AND p.id = t.id
GROUP BY m.method, t.label
"""

CONFUSION_MATRIX_SQL = _with(_POINTS, _KNN5, _CENTROIDS, _BOTH) + """
SELECT m.method, t.label, p.prediction, count(*) AS n
FROM methods m CROSS JOIN truth t LEFT JOIN both_preds p ON p.method = m.method AND p.id = t.id
GROUP BY m.method, t.label, p.prediction
"""

PREDICTION_DISTRIBUTION_SQL = _with(_POINTS, _KNN5, _CENTROIDS, _BOTH) + """
SELECT method, prediction, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY method) AS share
FROM both_preds GROUP BY method, prediction
"""

CLASSIFIER_AGREEMENT_SQL = _with(_POINTS, _KNN5, _CENTROIDS) + """
SELECT count(*) AS n_points, count(*) FILTER (WHERE a = b) AS n_agree,
       CASE WHEN count(*) = 0 THEN 'NaN'::DOUBLE ELSE count(*) FILTER (WHERE a = b) / count(*) END AS agreement,
       count(*) FILTER (WHERE a = b AND label IS NOT NULL) AS n_labeled_agree,
       count(*) FILTER (WHERE a = b AND a = label) AS n_correct_agree,
       count(*) FILTER (WHERE a <> b AND label IS NOT NULL) AS n_labeled_differ,
       count(*) FILTER (WHERE a <> b AND a = label) AS n_knn_right_differ,
       count(*) FILTER (WHERE a <> b AND b = label) AS n_ncc_right_differ
FROM (SELECT q.label, k.prediction AS a, c.prediction AS b
      FROM queries q JOIN knn k ON q.id = k.id JOIN ncc c ON q.id = c.id)
"""

_SWEEP = """
ks AS (SELECT * FROM (VALUES (1), (3), (5), (7), (9), (15), (25)) v(k)),
ranked AS (
  SELECT q.id AS query_id, t.label,
         row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, t.features), t.id) AS rank
  FROM queries q CROSS JOIN train t QUALIFY rank <= 25
),
kvotes AS (SELECT k, query_id, label, count(*) AS v FROM ranked JOIN ks ON rank <= k GROUP BY k, query_id, label),
kpred AS (SELECT k, query_id AS id, label AS prediction FROM kvotes
          QUALIFY row_number() OVER (PARTITION BY k, query_id ORDER BY v DESC, label) = 1)
"""

KNN_K_SWEEP_SQL = _with(_POINTS, _SWEEP) + """
SELECT ks.k::INTEGER AS k, count(*) FILTER (WHERE t.label = p.prediction) AS n_correct, count(*) AS n_total,
       count(*) FILTER (WHERE t.label = p.prediction) / count(*) AS accuracy
FROM ks CROSS JOIN truth t LEFT JOIN kpred p ON p.k = ks.k AND p.id = t.id
GROUP BY ks.k
"""

ACCURACY_BY_RUN_SQL = f"""
WITH tp AS (SELECT DISTINCT ON (point_id) * FROM train_points),
pts AS MATERIALIZED (SELECT point_id AS id, run_id, label, features FROM tp WHERE label IS NOT NULL AND {_VALID}),
runs AS (SELECT DISTINCT run_id FROM pts),
cent AS (
  SELECT r.run_id, p.label, list(m ORDER BY pos) AS centroid FROM runs r,
  LATERAL (
    SELECT label, pos, avg(x) AS m
    FROM (SELECT label, unnest(features) AS x, unnest(range(28)) AS pos FROM pts WHERE pts.run_id <> r.run_id)
    GROUP BY label, pos) p
  GROUP BY r.run_id, p.label
),
pred AS (
  SELECT p.id, p.run_id, p.label, c.label AS prediction
  FROM pts p LEFT JOIN cent c ON c.run_id = p.run_id
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY list_distance(p.features, c.centroid), c.label) = 1
)
SELECT run_id, count(*) AS n_total, count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM pred GROUP BY run_id
"""

# Line numbering and parsing of the text tables.
def _lines_cte(table: str, p: str = "") -> str:
    """CTEs ``{p}lines`` (parseable or not, numbered) and ``{p}judged`` (with the first fault)."""
    return rf"""
{p}nb AS (
  SELECT file_name, line_no, value,
         row_number() OVER (ORDER BY file_name, line_no) - 1 AS id
  FROM {table} WHERE NOT regexp_full_match(value, '[ \t]*')
),
{p}body AS (SELECT *, regexp_replace(value, ',+$', '') AS b FROM {p}nb),
{p}split AS (
  SELECT *, string_split(b, ',') AS parts, strpos(b, ',') > 0 AS has_fields FROM {p}body
),
{p}parsed AS (
  SELECT file_name, line_no, value, id, parts[1] AS label,
         CASE WHEN NOT has_fields THEN true
              ELSE len(list_filter(parts[2:], lambda f: NOT regexp_full_match(
                     regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                     '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity'))) = 0
         END AS parseable,
         parts, has_fields
  FROM {p}split
),
{p}lines AS (
  SELECT file_name, line_no, value, id, label, parseable,
         CASE WHEN NOT parseable THEN NULL
              WHEN NOT has_fields THEN []::DOUBLE[]
              ELSE list_transform(parts[2:], lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')::DOUBLE)
         END AS features
  FROM {p}parsed
),
{p}judged AS MATERIALIZED (
  SELECT *, CASE WHEN NOT parseable THEN 'bad_field'
                 WHEN len(features) <> 28 THEN 'wrong_length'
                 WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
            END AS fault
  FROM {p}lines
)
"""


_LINES = _lines_cte("{table}")

ROW_INDEX_SQL = r"""
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS id
FROM train_lines WHERE NOT regexp_full_match(value, '[ \t]*')
"""

READ_LABELED_TEXT_SQL = "WITH " + _LINES.replace("{table}", "train_lines").strip() + """
SELECT id, file_name, line_no, label, features FROM lines WHERE parseable
"""

READ_TEST_SET_SQL = "WITH " + _LINES.replace("{table}", "test_lines").strip() + """
SELECT id, label, features FROM lines WHERE parseable
"""

QUARANTINE_BAD_LINES_SQL = "WITH " + _LINES.replace("{table}", "train_lines").strip() + """
SELECT file_name, line_no, id, value, fault AS reason FROM judged WHERE fault IS NOT NULL
"""

INGEST_REPORT_SQL = "WITH " + _LINES.replace("{table}", "train_lines").strip() + r"""
SELECT a.file_name, a.n_lines, a.n_blank,
       coalesce(j.n_valid, 0) AS n_valid, coalesce(j.n_bad_field, 0) AS n_bad_field,
       coalesce(j.n_wrong_length, 0) AS n_wrong_length, coalesce(j.n_not_finite, 0) AS n_not_finite
FROM (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE regexp_full_match(value, '[ \t]*')) AS n_blank
      FROM train_lines GROUP BY file_name) a
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE fault IS NULL) AS n_valid, count(*) FILTER (WHERE fault = 'bad_field') AS n_bad_field,
                  count(*) FILTER (WHERE fault = 'wrong_length') AS n_wrong_length, count(*) FILTER (WHERE fault = 'not_finite') AS n_not_finite
           FROM judged GROUP BY file_name) j USING (file_name)
"""

_TEXT_CENTROIDS = """
tcent AS (
  SELECT label, max(n) AS n, list(m ORDER BY pos) AS centroid FROM (
    SELECT label, pos, avg(x) AS m, count(*) AS n
    FROM (SELECT label, unnest(features) AS x, unnest(range(28)) AS pos FROM judged WHERE fault IS NULL)
    GROUP BY label, pos)
  GROUP BY label
)
"""

NCC_FIT_TEXT_SQL = "WITH " + _LINES.replace("{table}", "train_lines").strip() + "," + _TEXT_CENTROIDS + """
SELECT label, n, centroid FROM tcent
"""

FEATURE_STATS_TEXT_SQL = "WITH " + _LINES.replace("{table}", "train_lines").strip() + """
SELECT pos::INTEGER AS pos, min(x) AS min, max(x) AS max, avg(x) AS mean
FROM (SELECT unnest(features) AS x, unnest(range(28)) AS pos FROM judged WHERE fault IS NULL) GROUP BY pos
"""

CONFLICTING_LABELS_SQL = _with(_POINTS) + """
SELECT min(id) AS first_id, count(*) AS n_points, list_sort(list(DISTINCT label)) AS labels
FROM (SELECT id, label, list_transform(features, lambda x: x + 0.0) AS v FROM train)
GROUP BY v HAVING count(DISTINCT label) > 1
"""

KNN_WEIGHTED_VOTE_SQL = _with(_POINTS, _KNN5) + """,
weighted AS (
  SELECT query_id, label, sum(CASE WHEN least_dist > 0 THEN 1 / dist WHEN dist = 0 THEN 1 ELSE 0 END) AS w
  FROM (SELECT *, min(dist) OVER (PARTITION BY query_id) AS least_dist FROM nb) GROUP BY ALL),
best AS (
  SELECT query_id, min(label) AS prediction
  FROM (SELECT *, max(w) OVER (PARTITION BY query_id) AS top FROM weighted) WHERE w >= top * (1 - 1e-9) GROUP BY ALL),
plain AS (
  SELECT query_id, min(label) AS unweighted
  FROM (SELECT *, max(votes) OVER (PARTITION BY query_id) AS top FROM votes) WHERE votes = top GROUP BY ALL)
SELECT point_id, label, prediction, unweighted
FROM qp JOIN best b ON point_id = b.query_id JOIN plain p ON point_id = p.query_id
"""

CLASS_AUC_SQL = _with(_POINTS, _KNN5, _CENTROIDS) + """,
known AS (SELECT * FROM queries WHERE label IS NOT NULL),
scores AS MATERIALIZED (
  SELECT 'knn' AS method, c.label, q.label = c.label AS member, coalesce(v.votes, 0)::DOUBLE AS score
  FROM known q CROSS JOIN cent c LEFT JOIN votes v ON v.query_id = q.id AND v.label = c.label
  UNION ALL
  SELECT 'ncc', c.label, q.label = c.label, -list_distance(q.features, c.centroid) FROM known q CROSS JOIN cent c),
won AS (
  SELECT p.method, p.label, avg(CASE WHEN p.score > n.score THEN 1 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS auc
  FROM scores p JOIN scores n ON p.method = n.method AND p.label = n.label AND p.member AND NOT n.member GROUP BY ALL)
SELECT method, label, count(*) FILTER (WHERE member) AS n_pos, count(*) FILTER (WHERE NOT member) AS n_neg,
       coalesce(any_value(auc), 'NaN'::DOUBLE) AS auc
FROM scores LEFT JOIN won USING (method, label) GROUP BY method, label HAVING count(*) FILTER (WHERE member) > 0
"""

ORACLE_SQL: dict[str, str] = {
    "class_auc": CLASS_AUC_SQL,
    "conflicting_labels": CONFLICTING_LABELS_SQL,
    "knn_weighted_vote": KNN_WEIGHTED_VOTE_SQL,
    "knn_fit": KNN_FIT_SQL,
    "knn_predict": KNN_PREDICT_SQL,
    "knn_join": KNN_JOIN_SQL,
    "neighbor_votes": NEIGHBOR_VOTES_SQL,
    "knn_tied_votes": KNN_TIED_VOTES_SQL,
    "pairwise_distances": PAIRWISE_DISTANCES_SQL,
    "rank_neighbors": RANK_NEIGHBORS_SQL,
    "knn_accuracy": KNN_ACCURACY_SQL,
    "knn_k_sweep": KNN_K_SWEEP_SQL,
    "ncc_fit": NCC_FIT_SQL,
    "ncc_predict": NCC_PREDICT_SQL,
    "ncc_accuracy": NCC_ACCURACY_SQL,
    "compare_classifiers": COMPARE_CLASSIFIERS_SQL,
    "per_class_accuracy": PER_CLASS_ACCURACY_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "prediction_distribution": PREDICTION_DISTRIBUTION_SQL,
    "classifier_agreement": CLASSIFIER_AGREEMENT_SQL,
    "accuracy_by_run": ACCURACY_BY_RUN_SQL,
    "centroid_distances": CENTROID_DISTANCES_SQL,
    "centroid_separation": CENTROID_SEPARATION_SQL,
    "nearest_centroid_margin": NEAREST_CENTROID_MARGIN_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "class_vector_sums": CLASS_VECTOR_SUMS_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "feature_stats": FEATURE_STATS_SQL,
    "feature_stats_by_class": FEATURE_STATS_BY_CLASS_SQL,
    "feature_dimension": FEATURE_DIMENSION_SQL,
    "validate_points": VALIDATE_POINTS_SQL,
    "scale_vectors": SCALE_VECTORS_SQL,
    "l2_normalize": L2_NORMALIZE_SQL,
    "mean_range_normalize": MEAN_RANGE_NORMALIZE_SQL,
    "mean_range_normalize_test": MEAN_RANGE_NORMALIZE_TEST_SQL,
    "row_index": ROW_INDEX_SQL,
    "read_labeled_text": READ_LABELED_TEXT_SQL,
    "read_test_set": READ_TEST_SET_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "ingest_report": INGEST_REPORT_SQL,
    "ncc_fit_text": NCC_FIT_TEXT_SQL,
    "feature_stats_text": FEATURE_STATS_TEXT_SQL,
}


# --- text jobs with classification -----------------------------------------------------

_TEXT_POINTS = (
    _lines_cte("train_lines", "tr_").strip()
    + ","
    + _lines_cte("test_lines", "te_").strip()
    + """,
train AS MATERIALIZED (SELECT id, label, features FROM tr_judged WHERE fault IS NULL),
queries AS MATERIALIZED (SELECT id, label, features FROM te_judged WHERE fault IS NULL),
truth AS (SELECT id, label FROM te_lines WHERE parseable)
"""
)

KNN_CLASSIFY_TEXT_SQL = _with(_TEXT_POINTS, _KNN5) + """
SELECT q.id, q.label, k.prediction FROM queries q JOIN knn k ON q.id = k.id
"""

NCC_CLASSIFY_TEXT_SQL = _with(_TEXT_POINTS, _CENTROIDS) + """
SELECT q.id, q.label, c.prediction, c.dist FROM queries q JOIN ncc c ON q.id = c.id
"""

COMPARE_CLASSIFIERS_TEXT_SQL = _with(_TEXT_POINTS, _KNN5, _CENTROIDS) + f"""
SELECT 'knn' AS method, * FROM ({_accuracy("knn")})
UNION ALL
SELECT 'ncc' AS method, * FROM ({_accuracy("ncc")})
"""

MEAN_RANGE_NORMALIZE_TEXT_SQL = _with(_TEXT_POINTS, _STATS) + """
SELECT p.id, p.label,
  list(CASE WHEN s.max = s.min THEN 'NaN'::DOUBLE ELSE (p.features[s.pos + 1] - s.mean) / (s.max - s.min) END
       ORDER BY s.pos) AS features
FROM train p CROSS JOIN stats s
GROUP BY p.id, p.label
"""

# --- arriving points, final over the whole table -----------------------------------------

_EVENTS = f"""
tp AS (SELECT DISTINCT ON (point_id) * FROM train_points),
train AS MATERIALIZED (SELECT point_id AS id, label, features FROM tp WHERE label IS NOT NULL AND {_VALID}),
ev AS MATERIALIZED (SELECT DISTINCT ON (event_id) * FROM incoming_points),
queries AS MATERIALIZED (
  SELECT event_id AS id, site, sent_at, received_at, label, features FROM ev WHERE {_VALID}
)
"""

NCC_PREDICT_STREAM_SQL = _with(_EVENTS, _CENTROIDS) + """
SELECT q.id AS event_id, q.site, timezone('UTC', q.sent_at) AS sent_at, c.prediction
FROM queries q JOIN ncc c ON q.id = c.id
"""

KNN_PREDICT_STREAM_SQL = _with(_EVENTS, _KNN5) + """
SELECT q.id AS event_id, q.site, timezone('UTC', q.sent_at) AS sent_at, k.prediction
FROM queries q JOIN knn k ON q.id = k.id
"""

STREAM_PREDICTION_COUNTS_SQL = _with(_EVENTS, _CENTROIDS) + """
SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, q.sent_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS window_start,
       c.prediction, count(*) AS n
FROM queries q JOIN ncc c ON q.id = c.id
GROUP BY ALL
"""

STREAM_ACCURACY_BY_SITE_SQL = _with(_EVENTS, _CENTROIDS) + """
SELECT e.site, count(*) AS n_total, count(*) FILTER (WHERE c.prediction = e.label) AS n_correct,
       count(*) FILTER (WHERE c.prediction = e.label) / count(*) AS accuracy
FROM ev e LEFT JOIN ncc c ON e.event_id = c.id
WHERE e.label IS NOT NULL
GROUP BY e.site
"""

NCC_FIT_STREAM_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM incoming_points),
train AS MATERIALIZED (SELECT event_id AS id, label, features FROM ev WHERE label IS NOT NULL AND {_VALID}),
""" + _CENTROIDS.strip().split(",\nncc AS")[0] + """
SELECT label, n, centroid FROM cent
"""

STREAM_QUARANTINE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM incoming_points)
SELECT event_id, site, timezone('UTC', received_at) AS received_at, reason FROM (
  SELECT *, CASE WHEN features IS NULL THEN 'null_features'
                 WHEN len(features) <> 28 THEN 'wrong_length'
                 WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
                 WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
            END AS reason
  FROM ev)
WHERE reason IS NOT NULL
"""

STREAM_ARRIVAL_LAG_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag
            FROM incoming_points)
SELECT site, count(*) AS n, max(lag) AS max_lag, count(*) FILTER (WHERE lag > 600) AS n_late_10m, count(*) FILTER (WHERE lag < 0) AS n_negative
FROM ev GROUP BY site
"""

ORACLE_SQL.update(
    {
        "knn_classify_text": KNN_CLASSIFY_TEXT_SQL,
        "ncc_classify_text": NCC_CLASSIFY_TEXT_SQL,
        "compare_classifiers_text": COMPARE_CLASSIFIERS_TEXT_SQL,
        "mean_range_normalize_text": MEAN_RANGE_NORMALIZE_TEXT_SQL,
    }
)

# --- classification after rescaling both sides ---------------------------------------------

_RAW_POINTS = _POINTS.replace("train AS MATERIALIZED (", "rtrain AS MATERIALIZED (").replace(
    "queries AS MATERIALIZED (", "rqueries AS MATERIALIZED ("
)

# Unit length: zero vectors left out, every other vector times 1 / |v|.
_UNIT = """
train AS MATERIALIZED (
  SELECT id, label, list_transform(features, lambda x: x * (1.0 / nrm)) AS features
  FROM (SELECT *, sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) AS nrm FROM rtrain)
  WHERE nrm <> 0
),
queries AS MATERIALIZED (
  SELECT id, label, list_transform(features, lambda x: x * (1.0 / nrm)) AS features
  FROM (SELECT *, sqrt(list_reduce(list_transform(features, lambda x: x * x), lambda a, b: a + b)) AS nrm FROM rqueries)
  WHERE nrm <> 0
)
"""

# Mean-range scaling of both sides with the training statistics; constant dimensions become 0.
_SCALED = """
rstats AS (
  SELECT pos, min(x) AS min, max(x) AS max, avg(x) AS mean
  FROM (SELECT unnest(features) AS x, unnest(range(28)) AS pos FROM rtrain) GROUP BY pos
),
train AS MATERIALIZED (
  SELECT p.id, p.label,
    list(CASE WHEN s.max = s.min THEN 0.0 ELSE (p.features[s.pos + 1] - s.mean) / (s.max - s.min) END
         ORDER BY s.pos) AS features
  FROM rtrain p CROSS JOIN rstats s GROUP BY p.id, p.label
),
queries AS MATERIALIZED (
  SELECT p.id, p.label,
    list(CASE WHEN s.max = s.min THEN 0.0 ELSE (p.features[s.pos + 1] - s.mean) / (s.max - s.min) END
         ORDER BY s.pos) AS features
  FROM rqueries p CROSS JOIN rstats s GROUP BY p.id, p.label
)
"""

KNN_PREDICT_L2_SQL = _with(_RAW_POINTS, _UNIT, _KNN5) + """
SELECT q.id AS point_id, q.label, k.prediction FROM queries q JOIN knn k ON q.id = k.id
"""

NCC_PREDICT_L2_SQL = _with(_RAW_POINTS, _UNIT, _CENTROIDS) + """
SELECT q.id AS point_id, q.label, c.prediction FROM queries q JOIN ncc c ON q.id = c.id
"""

KNN_PREDICT_NORMALIZED_SQL = _with(_RAW_POINTS, _SCALED, _KNN5) + """
SELECT q.id AS point_id, q.label, k.prediction FROM queries q JOIN knn k ON q.id = k.id
"""

NCC_PREDICT_NORMALIZED_SQL = _with(_RAW_POINTS, _SCALED, _CENTROIDS) + """
SELECT q.id AS point_id, q.label, c.prediction FROM queries q JOIN ncc c ON q.id = c.id
"""

ORACLE_SQL.update(
    {
        "knn_predict_l2": KNN_PREDICT_L2_SQL,
        "ncc_predict_l2": NCC_PREDICT_L2_SQL,
        "knn_predict_normalized": KNN_PREDICT_NORMALIZED_SQL,
        "ncc_predict_normalized": NCC_PREDICT_NORMALIZED_SQL,
    }
)

# Arrivals with a valid vector, and values of both sides by position.
_ARRIVALS = f"""
ip AS (SELECT DISTINCT ON (event_id) * FROM incoming_points),
arrived AS MATERIALIZED (SELECT * FROM ip WHERE {_VALID})
"""

SITE_FEATURE_DRIFT_SQL = _with(_POINTS, _ARRIVALS) + """,
a AS MATERIALIZED (SELECT site, unnest(features) AS x, unnest(range(28)) AS pos FROM arrived),
t AS MATERIALIZED (SELECT unnest(features) AS x, unnest(range(28)) AS pos FROM train),
xs AS (SELECT s.site, u.pos, u.x FROM (SELECT DISTINCT site FROM a) s CROSS JOIN (SELECT pos, x FROM a UNION SELECT pos, x FROM t) u),
na AS (SELECT site, pos, x, count(*) AS n FROM a GROUP BY ALL),
nt AS (SELECT pos, x, count(*) AS n FROM t GROUP BY ALL),
steps AS (
  SELECT site, pos, sum(coalesce(na.n, 0)) OVER w AS upto, sum(coalesce(nt.n, 0)) OVER w AS known
  FROM xs LEFT JOIN na USING (site, pos, x) LEFT JOIN nt USING (pos, x)
  WINDOW w AS (PARTITION BY site, pos ORDER BY x)
),
gaps AS (
  SELECT site, pos, max(upto)::BIGINT AS n, max(abs(upto / n_site - known / n_train)) AS drift
  FROM steps JOIN (SELECT site, count(*) AS n_site FROM arrived GROUP BY site) USING (site), (SELECT count(*) AS n_train FROM train)
  GROUP BY site, pos
),
means AS (SELECT site, pos, avg(x) AS mean FROM a GROUP BY site, pos),
usual AS (SELECT pos, avg(x) AS mean, max(x) - min(x) AS span FROM t GROUP BY pos)
SELECT site, pos::INTEGER AS pos, n, drift, CASE WHEN span = 0 THEN 'NaN'::DOUBLE ELSE (means.mean - usual.mean) / span END AS shift
FROM gaps JOIN means USING (site, pos) JOIN usual USING (pos)
"""

RETRAIN_WITH_ARRIVALS_SQL = _with(_POINTS, _ARRIVALS) + """,
pts AS MATERIALIZED (
  SELECT 'old' AS model, 0 AS fresh, id, label, features FROM train
  UNION ALL SELECT 'new', 0, id, label, features FROM train
  UNION ALL SELECT 'new', 1, event_id, label, features FROM arrived WHERE label IS NOT NULL
),
near AS (
  SELECT q.id, p.model, p.label FROM queries q CROSS JOIN pts p
  QUALIFY row_number() OVER (PARTITION BY q.id, p.model ORDER BY list_distance(q.features, p.features), p.fresh, p.id) <= 5
),
cent AS (
  SELECT model, label, list(m ORDER BY pos) AS centroid
  FROM (SELECT model, label, pos, avg(x) AS m FROM (SELECT model, label, unnest(features) AS x, unnest(range(28)) AS pos FROM pts) GROUP BY ALL)
  GROUP BY model, label
),
guesses AS (
  (SELECT 'knn' AS method, id, model, label AS prediction FROM near GROUP BY id, model, label
   QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY count(*) DESC, label) = 1)
  UNION ALL
  (SELECT 'ncc', q.id, c.model, c.label FROM queries q CROSS JOIN cent c
   QUALIFY row_number() OVER (PARTITION BY q.id, c.model ORDER BY list_distance(q.features, c.centroid), c.label) = 1)
),
hits AS (
  SELECT method, count(*) FILTER (WHERE model = 'old') AS n_old, count(*) FILTER (WHERE model = 'new') AS n_new
  FROM guesses g JOIN truth t ON g.id = t.id AND g.prediction = t.label GROUP BY method
)
SELECT method, (SELECT count(*) FROM truth) AS n_total, coalesce(n_old, 0) AS n_correct_old, coalesce(n_new, 0) AS n_correct_new,
       coalesce(n_new, 0) >= coalesce(n_old, 0) AS adopted
FROM (VALUES ('knn'), ('ncc')) AS m(method) LEFT JOIN hits USING (method)
"""

ORACLE_SQL.update({"site_feature_drift": SITE_FEATURE_DRIFT_SQL, "retrain_with_arrivals": RETRAIN_WITH_ARRIVALS_SQL})
