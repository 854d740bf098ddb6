"""Reference SQL for the batch jobs, in DuckDB's dialect.

Each public constant is a complete query over views named after the raw
feeds (listens, songs, members, rec_requests) that states what the job
of the same name returns. The test suite runs them in DuckDB and
compares the rows with the Spark jobs. They are specifications, not an
execution path: the jobs themselves are DataFrame plans.
"""

# Building blocks shared by the queries below.
_BASE = """
usable AS (
  SELECT * FROM listens
  WHERE msno IS NOT NULL AND msno <> '' AND song_id IS NOT NULL AND song_id <> ''
),
interactions AS (
  SELECT msno, song_id,
         CAST(COALESCE(MAX(CASE WHEN target IN (0, 1) THEN target END), 0) AS INTEGER) AS target,
         CAST(COUNT(DISTINCT event_id) AS BIGINT) AS plays
  FROM usable GROUP BY msno, song_id
),
train AS (
  SELECT msno, song_id, target FROM interactions
  WHERE ('0x' || substr(md5('42|' || msno || '|' || song_id), 1, 8))::BIGINT < 429496729
)"""

_DICTIONARIES = """
user_dictionary AS (
  SELECT msno, CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, msno ASC) - 1 AS INTEGER) AS idx, n_rows
  FROM (SELECT msno, CAST(COUNT(*) AS BIGINT) AS n_rows FROM interactions GROUP BY msno)
),
song_dictionary AS (
  SELECT song_id, CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, song_id ASC) - 1 AS INTEGER) AS idx, n_rows
  FROM (SELECT song_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM interactions GROUP BY song_id)
)"""

_CATALOG = """
catalog AS (
  SELECT * EXCLUDE (_v) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY updated_at DESC) AS _v FROM songs
  ) WHERE _v = 1
)"""


def _similarity(entity: str, feature: str, source: str, name: str) -> str:
    """CTEs {name}_deg, {name}_pairs and {name} (entity, other_entity, shared, q)."""
    return f"""
{name}_deg AS (SELECT {entity}, COUNT(*) AS d FROM {source} GROUP BY {entity}),
{name}_pairs AS (
  SELECT a.{entity} AS {entity}, b.{entity} AS other_{entity}, COUNT(*) AS shared
  FROM {source} a JOIN {source} b ON a.{feature} = b.{feature}
  GROUP BY 1, 2
),
{name} AS (
  SELECT p.{entity}, p.other_{entity}, CAST(p.shared AS BIGINT) AS shared,
         CAST(floor(CAST(p.shared AS DOUBLE) / sqrt(CAST(da.d * db.d AS DOUBLE)) * CAST(1000000000 AS DOUBLE)
                    + CAST(0.5 AS DOUBLE)) AS BIGINT) AS q
  FROM {name}_pairs p
  JOIN {name}_deg da ON p.{entity} = da.{entity}
  JOIN {name}_deg db ON p.other_{entity} = db.{entity}
)"""


def _neighbors(entity: str, sim: str, k: int, name: str, include_self: bool = True) -> str:
    """CTE {name}: entity, neighbor_entity, q, similarity, rank <= k."""
    where = "" if include_self else f"WHERE {entity} <> other_{entity}"
    return f"""
{name} AS (
  SELECT {entity}, other_{entity} AS neighbor_{entity}, q,
         CAST(q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS similarity, rank
  FROM (
    SELECT {entity}, other_{entity}, q,
           CAST(ROW_NUMBER() OVER (PARTITION BY {entity} ORDER BY q DESC, other_{entity} ASC) AS INTEGER) AS rank
    FROM {sim} {where}
  ) WHERE rank <= {k}
)"""


def _user_cf(nbr: str, hist: str, name: str) -> str:
    """CTE {name}: msno, song_id, score_q for unheard songs."""
    return f"""
{name} AS (
  SELECT c.msno, c.song_id, c.score_q FROM (
    SELECT n.msno, t.song_id, CAST(SUM(n.q) AS BIGINT) AS score_q
    FROM {nbr} n JOIN {hist} t ON t.msno = n.neighbor_msno
    GROUP BY 1, 2
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM {hist} h WHERE h.msno = c.msno AND h.song_id = c.song_id)
)"""


def _song_cf(nbr: str, hist: str, name: str) -> str:
    """CTE {name}: msno, song_id, score_q for unheard songs."""
    return f"""
{name} AS (
  SELECT c.msno, c.song_id, c.score_q FROM (
    SELECT h.msno, n.neighbor_song_id AS song_id, CAST(SUM(n.q) AS BIGINT) AS score_q
    FROM {hist} h JOIN {nbr} n ON n.song_id = h.song_id
    GROUP BY 1, 2
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM {hist} h WHERE h.msno = c.msno AND h.song_id = c.song_id)
)"""


def _top(cands: str, n: int, name: str) -> str:
    """CTE {name}: msno, song_id, score, rank <= n."""
    return f"""
{name} AS (
  SELECT msno, song_id, CAST(score_q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS score, rank FROM (
    SELECT msno, song_id, score_q,
           CAST(ROW_NUMBER() OVER (PARTITION BY msno ORDER BY score_q DESC, song_id ASC) AS INTEGER) AS rank
    FROM {cands}
  ) WHERE rank <= {n}
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_USER_NBR = _similarity("msno", "song_id", "train", "user_sim") + "," + _neighbors("msno", "user_sim", 30, "user_nbr")
_SONG_NBR = _similarity("song_id", "msno", "train", "song_sim") + "," + _neighbors("song_id", "song_sim", 20, "song_nbr")
_USER_TOP = _USER_NBR + "," + _user_cf("user_nbr", "train", "user_cand") + "," + _top("user_cand", 20, "user_top")
_SONG_TOP = _SONG_NBR + "," + _song_cf("song_nbr", "train", "song_cand") + "," + _top("song_cand", 20, "song_top")

_DRAWS = """
draws AS (
  SELECT CAST(d.draw AS INTEGER) AS draw, u.idx, u.msno
  FROM (SELECT range AS draw FROM range(100)) d
  JOIN user_dictionary u
    ON u.idx = CAST(('0x' || substr(md5('42|' || CAST(d.draw AS VARCHAR)), 1, 8))::BIGINT
                    % (SELECT COUNT(*) FROM user_dictionary) AS INTEGER)
),
truth AS (
  SELECT DISTINCT i.msno, i.song_id FROM interactions i WHERE i.msno IN (SELECT msno FROM draws)
)"""


def _precision(top: str, model: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT '{model}' AS model, d.draw, d.msno,
         CAST(COALESCE(s.hits, 0) AS BIGINT) AS hits, CAST(COALESCE(s.n_recs, 0) AS BIGINT) AS n_recs,
         CASE WHEN COALESCE(s.n_recs, 0) = 0 THEN 0.0
              ELSE CAST(s.hits AS DOUBLE) / CAST(s.n_recs AS DOUBLE) END AS precision
  FROM draws d LEFT JOIN (
    SELECT r.msno, SUM(CASE WHEN t.msno IS NULL THEN 0 ELSE 1 END) AS hits, COUNT(*) AS n_recs
    FROM {top} r LEFT JOIN truth t ON r.msno = t.msno AND r.song_id = t.song_id
    GROUP BY r.msno
  ) s ON s.msno = d.msno
)"""


LISTEN_INTERACTIONS_SQL = _with(_BASE) + "\nSELECT * FROM interactions"

TRAIN_SAMPLE_SQL = _with(_BASE) + "\nSELECT * FROM train"

USER_DICTIONARY_SQL = _with(_BASE, _DICTIONARIES) + "\nSELECT * FROM user_dictionary"

SONG_DICTIONARY_SQL = _with(_BASE, _DICTIONARIES) + "\nSELECT * FROM song_dictionary"

CATALOG_CURRENT_SQL = _with(_CATALOG) + "\nSELECT * FROM catalog"

L2_NORMALIZE_USERS_SQL = _with(_BASE) + """
SELECT t.msno, t.song_id, 1.0 / sqrt(CAST(d.d AS DOUBLE)) AS weight
FROM train t JOIN (SELECT msno, COUNT(*) AS d FROM train GROUP BY msno) d ON t.msno = d.msno"""

L2_NORMALIZE_SONGS_SQL = _with(_BASE) + """
SELECT t.song_id, t.msno, 1.0 / sqrt(CAST(d.d AS DOUBLE)) AS weight
FROM train t JOIN (SELECT song_id, COUNT(*) AS d FROM train GROUP BY song_id) d ON t.song_id = d.song_id"""

USER_SIMILARITY_SQL = _with(_BASE, _similarity("msno", "song_id", "train", "user_sim")) + """
SELECT msno, other_msno, shared, CAST(q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS similarity FROM user_sim"""

SONG_SIMILARITY_SQL = _with(_BASE, _similarity("song_id", "msno", "train", "song_sim")) + """
SELECT song_id, other_song_id, shared, CAST(q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS similarity FROM song_sim"""

BUILD_USER_NEIGHBORS_SQL = _with(_BASE, _USER_NBR) + "\nSELECT msno, neighbor_msno, similarity, rank FROM user_nbr"

BUILD_SONG_NEIGHBORS_SQL = _with(_BASE, _SONG_NBR) + "\nSELECT song_id, neighbor_song_id, similarity, rank FROM song_nbr"

SONG_NEIGHBORS_NO_SELF_SQL = _with(
    _BASE, _similarity("song_id", "msno", "train", "song_sim"), _neighbors("song_id", "song_sim", 20, "song_nbr", False)
) + "\nSELECT song_id, neighbor_song_id, similarity, rank FROM song_nbr"

USER_NEIGHBORS_FULL_LOG_SQL = _with(
    _BASE, _similarity("msno", "song_id", "interactions", "user_sim"), _neighbors("msno", "user_sim", 30, "user_nbr")
) + "\nSELECT msno, neighbor_msno, similarity, rank FROM user_nbr"

SONG_NEIGHBORS_FULL_LOG_SQL = _with(
    _BASE, _similarity("song_id", "msno", "interactions", "song_sim"), _neighbors("song_id", "song_sim", 20, "song_nbr")
) + "\nSELECT song_id, neighbor_song_id, similarity, rank FROM song_nbr"

USER_NEIGHBORS_CAPPED_SQL = _with(_BASE) + """,
udeg AS (SELECT msno, COUNT(*) AS d FROM train GROUP BY msno),
capped AS (SELECT * FROM train WHERE song_id IN (SELECT song_id FROM train GROUP BY song_id HAVING COUNT(*) <= 1000)),
pairs AS (
  SELECT a.msno, b.msno AS other_msno, COUNT(*) AS shared
  FROM capped a JOIN capped b ON a.song_id = b.song_id GROUP BY 1, 2
),
sim AS (
  SELECT p.msno, p.other_msno,
         CAST(floor(CAST(p.shared AS DOUBLE) / sqrt(CAST(da.d * db.d AS DOUBLE)) * CAST(1000000000 AS DOUBLE)
                    + CAST(0.5 AS DOUBLE)) AS BIGINT) AS q
  FROM pairs p JOIN udeg da ON p.msno = da.msno JOIN udeg db ON p.other_msno = db.msno
),""" + _neighbors("msno", "sim", 30, "user_nbr") + "\nSELECT msno, neighbor_msno, similarity, rank FROM user_nbr"

USER_KNN_SQL = _with(_BASE, _USER_NBR) + """
SELECT msno, neighbor_msno, similarity,
       CAST(ROW_NUMBER() OVER (PARTITION BY msno ORDER BY rank) AS INTEGER) AS rank
FROM user_nbr WHERE msno <> neighbor_msno
QUALIFY ROW_NUMBER() OVER (PARTITION BY msno ORDER BY rank) <= 20"""

USER_CF_CANDIDATES_SQL = _with(_BASE, _USER_NBR, _user_cf("user_nbr", "train", "user_cand")) + """
SELECT msno, song_id, CAST(score_q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS score FROM user_cand"""

USER_CF_TOP20_ALL_SQL = _with(_BASE, _USER_TOP) + "\nSELECT * FROM user_top"

SONG_CF_TOP20_ALL_SQL = _with(_BASE, _SONG_TOP) + "\nSELECT * FROM song_top"

USER_CF_TOP20_K20_SQL = _with(_BASE, _USER_NBR) + """,
knn AS (
  SELECT msno, neighbor_msno, q FROM user_nbr WHERE msno <> neighbor_msno
  QUALIFY ROW_NUMBER() OVER (PARTITION BY msno ORDER BY rank) <= 20
),""" + _user_cf("knn", "train", "cand") + "," + _top("cand", 20, "top") + "\nSELECT * FROM top"

USER_CF_NAMED_ALL_SQL = _with(_BASE, _USER_TOP, _CATALOG) + """
SELECT r.msno, r.song_id, c.name, r.score, r.rank FROM user_top r JOIN catalog c ON c.song_id = r.song_id"""

SONG_CF_NAMED_ALL_SQL = _with(_BASE, _SONG_TOP, _CATALOG) + """
SELECT r.msno, r.song_id, c.name, r.score, r.rank FROM song_top r JOIN catalog c ON c.song_id = r.song_id"""

USER_CF_FOR_USER_SQL = _with(_BASE, _DICTIONARIES, _USER_TOP, _CATALOG) + """
SELECT r.msno, r.song_id, c.name, r.score, r.rank
FROM user_top r JOIN catalog c ON c.song_id = r.song_id
WHERE r.msno IN (SELECT msno FROM user_dictionary WHERE idx = 42)"""

SONG_CF_FOR_USER_SQL = _with(_BASE, _DICTIONARIES, _SONG_TOP, _CATALOG) + """
SELECT r.msno, r.song_id, c.name, r.score, r.rank
FROM song_top r JOIN catalog c ON c.song_id = r.song_id
WHERE r.msno IN (SELECT msno FROM user_dictionary WHERE idx = 42)"""

USER_CF_TOP20_FULL_LOG_SQL = _with(
    _BASE,
    _similarity("msno", "song_id", "interactions", "user_sim"),
    _neighbors("msno", "user_sim", 30, "user_nbr"),
    _user_cf("user_nbr", "interactions", "cand"),
    _top("cand", 20, "top"),
) + "\nSELECT * FROM top"

SONG_CF_TOP20_FULL_LOG_SQL = _with(
    _BASE,
    _similarity("song_id", "msno", "interactions", "song_sim"),
    _neighbors("song_id", "song_sim", 20, "song_nbr"),
    _song_cf("song_nbr", "interactions", "cand"),
    _top("cand", 20, "top"),
) + "\nSELECT * FROM top"

UNNAMED_RECOMMENDATIONS_SQL = _with(_BASE, _USER_TOP, _SONG_TOP) + """
SELECT 'user_cf' AS model, msno, song_id, rank FROM user_top WHERE song_id NOT IN (SELECT song_id FROM songs)
UNION ALL
SELECT 'song_cf' AS model, msno, song_id, rank FROM song_top WHERE song_id NOT IN (SELECT song_id FROM songs)"""

EVAL_DRAWS_SQL = _with(_BASE, _DICTIONARIES, _DRAWS) + "\nSELECT * FROM draws"

EVAL_GROUND_TRUTH_SQL = _with(_BASE, _DICTIONARIES, _DRAWS) + "\nSELECT * FROM truth"

USER_CF_PRECISION_BY_DRAW_SQL = _with(_BASE, _DICTIONARIES, _DRAWS, _USER_TOP, _precision("user_top", "user_cf", "prec")) + "\nSELECT * FROM prec"

SONG_CF_PRECISION_BY_DRAW_SQL = _with(_BASE, _DICTIONARIES, _DRAWS, _SONG_TOP, _precision("song_top", "song_cf", "prec")) + "\nSELECT * FROM prec"

EVALUATE_CF_SQL = _with(
    _BASE, _DICTIONARIES, _DRAWS, _USER_TOP, _SONG_TOP, _precision("user_top", "user_cf", "up"), _precision("song_top", "song_cf", "sp")
) + """
SELECT model, CAST(COUNT(*) AS BIGINT) AS n_draws, AVG(precision) AS mean_precision
FROM (SELECT * FROM up UNION ALL SELECT * FROM sp) GROUP BY model"""

PRECISION_ALL_MEMBERS_SQL = _with(_BASE, _DICTIONARIES, _USER_TOP, _SONG_TOP) + """,
per AS (
  SELECT m.model, u.msno, COALESCE(s.hits, 0) AS hits, COALESCE(s.n_recs, 0) AS n_recs
  FROM user_dictionary u
  CROSS JOIN (SELECT 'user_cf' AS model UNION ALL SELECT 'song_cf') m
  LEFT JOIN (
    SELECT model, r.msno, SUM(CASE WHEN i.msno IS NULL THEN 0 ELSE 1 END) AS hits, COUNT(*) AS n_recs
    FROM (SELECT 'user_cf' AS model, * FROM user_top UNION ALL SELECT 'song_cf' AS model, * FROM song_top) r
    LEFT JOIN interactions i ON i.msno = r.msno AND i.song_id = r.song_id
    GROUP BY model, r.msno
  ) s ON s.msno = u.msno AND s.model = m.model
)
SELECT model, CAST(COUNT(*) AS BIGINT) AS n_members,
       CAST(COUNT(*) FILTER (WHERE n_recs > 0) AS BIGINT) AS n_with_list,
       AVG(CASE WHEN n_recs = 0 THEN 0.0 ELSE CAST(hits AS DOUBLE) / n_recs END) AS mean_precision,
       AVG(CASE WHEN n_recs > 0 THEN CAST(hits AS DOUBLE) / n_recs END) AS mean_precision_with_list
FROM per GROUP BY model"""

EXPLAIN_SONG_CF_SQL = _with(_BASE, _SONG_TOP, _CATALOG) + """
SELECT r.msno, r.song_id, c.name, h.song_id AS reason_song_id, rc.name AS reason_name, n.similarity,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.msno, r.song_id ORDER BY n.q DESC, h.song_id ASC) AS INTEGER) AS reason_rank
FROM song_top r
JOIN train h ON h.msno = r.msno
JOIN song_nbr n ON n.song_id = h.song_id AND n.neighbor_song_id = r.song_id
LEFT JOIN catalog c ON c.song_id = r.song_id
LEFT JOIN catalog rc ON rc.song_id = h.song_id"""


def _lists_until(time: str | None) -> str:
    """A query for both models' lists from the listens before a time, or from all."""
    log = "" if time is None else f"listens AS (SELECT * FROM main.listens WHERE arrival_time < TIMESTAMPTZ '{time}'),"
    return f"""
    SELECT * FROM (WITH {log} {_BASE}, {_USER_TOP}, {_SONG_TOP}
      SELECT 'user_cf' AS model, * FROM user_top UNION ALL SELECT 'song_cf' AS model, * FROM song_top)"""


REFRESH_LISTS_SQL = f"""
WITH old AS ({_lists_until("2026-12-01 00:00:00+00")}),
new AS ({_lists_until(None)})
SELECT model, msno, song_id, o.rank AS old_rank, n.rank AS new_rank, n.score
FROM old o FULL JOIN new n USING (model, msno, song_id)
WHERE o.rank IS DISTINCT FROM n.rank OR o.score IS DISTINCT FROM n.score"""

EVALUATE_TIME_SPLIT_SQL = _with(
    _BASE,
    """
past AS (SELECT DISTINCT msno, song_id FROM usable WHERE arrival_time < TIMESTAMPTZ '2026-10-01 00:00:00+00'),
future AS (
  SELECT msno, song_id FROM interactions i
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.msno = i.msno AND p.song_id = i.song_id)
),
evaluated AS (SELECT msno, COUNT(*) AS n_future FROM future WHERE msno IN (SELECT msno FROM past) GROUP BY msno)""",
    _similarity("msno", "song_id", "past", "user_sim"),
    _neighbors("msno", "user_sim", 30, "user_nbr"),
    _user_cf("user_nbr", "past", "user_cand"),
    _top("user_cand", 20, "user_top"),
    _similarity("song_id", "msno", "past", "song_sim"),
    _neighbors("song_id", "song_sim", 20, "song_nbr"),
    _song_cf("song_nbr", "past", "song_cand"),
    _top("song_cand", 20, "song_top"),
    """
popular AS (
  SELECT e.msno, s.song_id
  FROM evaluated e CROSS JOIN (SELECT song_id, COUNT(*) AS n FROM past GROUP BY song_id) s
  WHERE NOT EXISTS (SELECT 1 FROM past p WHERE p.msno = e.msno AND p.song_id = s.song_id)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.msno ORDER BY s.n DESC, s.song_id ASC) <= 20
),
lists AS (
  SELECT 'user_cf' AS model, msno, song_id FROM user_top
  UNION ALL SELECT 'song_cf', msno, song_id FROM song_top
  UNION ALL SELECT 'popular', msno, song_id FROM popular
),
per AS (
  SELECT m.model, e.msno, e.n_future, COUNT(l.song_id) AS n_recs, COUNT(f.song_id) AS hits
  FROM evaluated e CROSS JOIN (VALUES ('user_cf'), ('song_cf'), ('popular')) m(model)
  LEFT JOIN lists l ON l.model = m.model AND l.msno = e.msno
  LEFT JOIN future f ON f.msno = l.msno AND f.song_id = l.song_id
  GROUP BY ALL
)""",
) + """
SELECT m.model, COUNT(per.msno) AS n_members,
       AVG(CASE WHEN n_recs = 0 THEN 0.0 ELSE CAST(hits AS DOUBLE) / n_recs END) FILTER (WHERE per.msno IS NOT NULL) AS mean_precision,
       AVG(CAST(hits AS DOUBLE) / n_future) AS mean_recall
FROM (VALUES ('user_cf'), ('song_cf'), ('popular')) m(model) LEFT JOIN per ON per.model = m.model
GROUP BY m.model"""

VALIDATE_LISTENS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN msno IS NULL OR msno = '' THEN 'missing_msno'
      WHEN song_id IS NULL OR song_id = '' THEN 'missing_song'
      WHEN target IS NULL OR target NOT IN (0, 1) THEN 'bad_target'
      WHEN event_time IS NULL THEN 'missing_event_time'
    END AS reason
  FROM listens
) WHERE reason IS NOT NULL"""

DEDUPE_LISTENS_SQL = """
SELECT * EXCLUDE (_c) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _c FROM listens
) WHERE _c = 1"""

PREPARE_LISTENS_SQL = _with(_BASE, _DICTIONARIES) + """
SELECT i.msno, i.song_id, u.idx AS user_index, s.idx AS song_index, i.target,
       (t.msno IS NOT NULL) AS in_train
FROM interactions i
JOIN user_dictionary u ON u.msno = i.msno
JOIN song_dictionary s ON s.song_id = i.song_id
LEFT JOIN train t ON t.msno = i.msno AND t.song_id = i.song_id"""

PREPARE_ALS_WEIGHTS_SQL = _with(_BASE, _DICTIONARIES) + """
SELECT t.msno, t.song_id, u.idx AS user_index, s.idx AS song_index, CAST(t.target + 1 AS FLOAT) AS weight
FROM train t JOIN user_dictionary u ON u.msno = t.msno JOIN song_dictionary s ON s.song_id = t.song_id"""

REQUEST_HISTORIES_SQL = _with(_BASE) + """
SELECT msno, song_id, target FROM train WHERE msno IN (SELECT msno FROM rec_requests WHERE msno IS NOT NULL)"""

COLD_REQUESTS_SQL = _with(_BASE) + """,
reqs AS (SELECT DISTINCT request_id, msno FROM rec_requests)
SELECT request_id, msno, reason FROM (
  SELECT request_id, msno, CASE
      WHEN msno IS NULL OR msno = '' THEN 'missing_msno'
      WHEN msno NOT IN (SELECT msno FROM members) AND msno NOT IN (SELECT msno FROM interactions) THEN 'unknown_member'
      WHEN msno NOT IN (SELECT msno FROM train) THEN 'no_history'
    END AS reason
  FROM reqs
) WHERE reason IS NOT NULL"""


def _serve(cands: str) -> str:
    return f"""
reqs AS (
  SELECT DISTINCT request_id, msno, COALESCE(n, 20) AS m FROM rec_requests
  WHERE msno IS NOT NULL AND msno <> '' AND COALESCE(n, 20) > 0
),
ranked AS (
  SELECT msno, song_id, CAST(score_q AS DOUBLE) / CAST(1000000000 AS DOUBLE) AS score,
         CAST(ROW_NUMBER() OVER (PARTITION BY msno ORDER BY score_q DESC, song_id ASC) AS INTEGER) AS rank
  FROM {cands}
)
SELECT q.request_id, q.msno, r.song_id, c.name, r.score, r.rank
FROM reqs q JOIN ranked r ON r.msno = q.msno AND r.rank <= q.m
JOIN catalog c ON c.song_id = r.song_id"""


SERVE_REQUESTS_USER_CF_SQL = _with(_BASE, _USER_NBR, _user_cf("user_nbr", "train", "user_cand"), _CATALOG, _serve("user_cand"))

SERVE_REQUESTS_SONG_CF_SQL = _with(_BASE, _SONG_NBR, _song_cf("song_nbr", "train", "song_cand"), _CATALOG, _serve("song_cand"))

SONG_POPULARITY_SQL = _with(_BASE) + """
SELECT i.song_id, i.listeners, p.plays, i.repeat_listeners,
       CAST(p.plays AS DOUBLE) / (SELECT COUNT(DISTINCT event_id) FROM usable) AS play_share,
       i.song_id IN (SELECT song_id FROM songs) AS in_catalog
FROM (SELECT song_id, CAST(COUNT(*) AS BIGINT) AS listeners,
             CAST(SUM(CASE WHEN target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_listeners
      FROM interactions GROUP BY song_id) i
JOIN (SELECT song_id, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS plays FROM usable GROUP BY song_id) p
  ON p.song_id = i.song_id"""

INTERACTION_PROFILE_SQL = _with(
    _BASE, _similarity("msno", "song_id", "train", "user_sim"), _similarity("song_id", "msno", "train", "song_sim")
) + """
SELECT
  (SELECT COUNT(*) FROM listens) AS listen_rows,
  (SELECT COUNT(*) FROM usable) AS usable_rows,
  (SELECT COUNT(DISTINCT event_id) FROM listens) AS distinct_events,
  (SELECT COUNT(*) FROM interactions) AS interactions,
  (SELECT COUNT(DISTINCT msno) FROM interactions) AS members,
  (SELECT COUNT(DISTINCT song_id) FROM interactions) AS songs,
  (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM interactions GROUP BY msno)) AS max_songs_per_member,
  (SELECT MAX(c) FROM (SELECT COUNT(*) AS c FROM interactions GROUP BY song_id)) AS max_members_per_song,
  (SELECT COUNT(*) FROM train) AS train_rows,
  (SELECT COUNT(DISTINCT msno) FROM train) AS train_members,
  (SELECT COUNT(DISTINCT song_id) FROM train) AS train_songs,
  (SELECT COUNT(*) FROM user_sim) AS user_pairs,
  (SELECT COUNT(*) FROM song_sim) AS song_pairs"""

STREAM_INGEST_LISTENS_SQL = _with(_BASE) + """
SELECT * EXCLUDE (_c) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _c FROM usable
) WHERE _c = 1"""

STREAM_INTERACTIONS_UPSERT_SQL = _with(_BASE) + """
SELECT msno, song_id,
       CAST(COALESCE(MAX(CASE WHEN target IN (0, 1) THEN target END), 0) AS INTEGER) AS target,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS plays,
       MIN(event_time) AS first_listen, MAX(event_time) AS last_listen
FROM usable GROUP BY msno, song_id"""

STREAM_SONG_PLAYS_HOURLY_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _c FROM listens
  ) WHERE _c = 1
),
counted AS (
  SELECT song_id, msno, event_id, epoch_us(arrival_time) AS arrival_us,
         epoch_us(event_time) - (epoch_us(event_time) % 3600000000) AS window_us
  FROM firsts
  WHERE song_id IS NOT NULL AND song_id <> '' AND event_time IS NOT NULL
)
SELECT song_id, to_timestamp(window_us / 1000000) AS window_start,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS plays,
       CAST(COUNT(DISTINCT CASE WHEN msno IS NOT NULL AND msno <> '' THEN msno END) AS BIGINT) AS listeners
FROM counted
WHERE arrival_us < window_us + 3 * CAST(3600000000 AS BIGINT)
GROUP BY song_id, window_us"""

STREAM_SERVE_REQUESTS_SONG_CF_SQL = SERVE_REQUESTS_SONG_CF_SQL

STREAM_SONG_NEIGHBORS_SQL = BUILD_SONG_NEIGHBORS_SQL

SERVE_COLD_REQUESTS_POPULAR_SQL = _with(_BASE, _CATALOG) + """,
reqs AS (SELECT DISTINCT request_id, msno, n FROM rec_requests),
cold AS (
  SELECT request_id, msno, COALESCE(n, 20) AS m FROM reqs
  WHERE COALESCE(n, 20) > 0 AND (msno IS NULL OR msno = '' OR msno NOT IN (SELECT msno FROM train))
),
pop AS (
  SELECT song_id, COUNT(*) AS listeners, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, song_id ASC) AS slot
  FROM interactions GROUP BY song_id
),
cand AS (
  SELECT c.request_id, c.msno, c.m, p.song_id, p.listeners, p.slot
  FROM cold c CROSS JOIN pop p
  WHERE NOT EXISTS (SELECT 1 FROM interactions i WHERE i.msno = c.msno AND i.song_id = p.song_id)
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY slot) AS rank FROM cand)
SELECT r.request_id, r.msno, r.song_id, cat.name, CAST(r.listeners AS DOUBLE) AS score, CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN catalog cat ON cat.song_id = r.song_id
WHERE r.rank <= r.m"""

NEXT_SONGS_SQL = """
WITH plays AS (
  SELECT msno, song_id, event_id, event_time FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY arrival_time) AS _c FROM listens
  )
  WHERE _c = 1 AND msno IS NOT NULL AND msno <> '' AND song_id IS NOT NULL AND song_id <> '' AND event_time IS NOT NULL
),
ordered AS (
  SELECT song_id AS next_song_id, event_time, LAG(song_id) OVER w AS song_id, LAG(event_time) OVER w AS last_time
  FROM plays WINDOW w AS (PARTITION BY msno ORDER BY event_time, event_id)
),
counted AS (
  SELECT song_id, next_song_id, CAST(COUNT(*) AS BIGINT) AS transitions FROM ordered
  WHERE song_id <> next_song_id AND event_time <= last_time + INTERVAL 30 MINUTES
  GROUP BY song_id, next_song_id
)
SELECT * FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY transitions DESC, next_song_id) AS INTEGER) AS rank FROM counted
) WHERE rank <= 20"""
