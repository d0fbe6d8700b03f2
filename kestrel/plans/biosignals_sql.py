"""Plain SQL (DuckDB dialect) stating the results of the biosignal jobs."""

_EMOTIONS = ["upset", "hostile", "alert", "ashamed", "inspired", "nervous",
             "determined", "attentive", "afraid", "active", "frustrated"]
_RX = r"^.*/biosignal/([^/]+)/([^/]+)/round_([0-9]+)/phase([0-9]+)/([^/]+)\.csv$"


def _keys(path: str = "file_path") -> str:
    return (f"regexp_extract({path}, '{_RX}', 1) AS session, regexp_extract({path}, '{_RX}', 2) AS participant, "
            f"CAST(regexp_extract({path}, '{_RX}', 3) AS INTEGER) AS round, "
            f"CAST(regexp_extract({path}, '{_RX}', 4) AS INTEGER) AS phase, "
            f"regexp_extract({path}, '{_RX}', 5) AS signal")


#: one row per (path, row index)
_UNIQUE = "SELECT DISTINCT ON (file_path, row_index) file_path, row_index, value, time FROM sensor_samples"

_RATE = "CASE signal WHEN 'BVP' THEN 64 WHEN 'EDA' THEN 4 WHEN 'HR' THEN 1 WHEN 'TEMP' THEN 4 END"

#: catalogue of signal files
SIGNAL_RECORDINGS_SQL = f"""
WITH f AS (
  SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
         min(time) AS first_time, max(time) AS last_time
  FROM ({_UNIQUE}) GROUP BY file_path),
k AS (SELECT *, {_keys()} FROM f WHERE regexp_matches(file_path, '{_RX}'))
SELECT session, participant, round, phase, signal, rows, null_values, first_time, last_time,
       CAST(rows AS DOUBLE) / {_RATE} AS seconds
FROM k WHERE signal IN ('BVP', 'EDA', 'HR', 'TEMP')
"""

_MEANS = f"""
  SELECT session, participant, round, phase,
         max(m) FILTER (WHERE signal = 'HR') AS hr_mean, max(m) FILTER (WHERE signal = 'EDA') AS eda_mean,
         max(m) FILTER (WHERE signal = 'TEMP') AS temp_mean, max(m) FILTER (WHERE signal = 'BVP') AS bvp_mean
  FROM (SELECT {_keys()}, avg(value) AS m FROM ({_UNIQUE}) WHERE regexp_matches(file_path, '{_RX}')
        GROUP BY file_path)
  WHERE signal IN ('BVP', 'EDA', 'HR', 'TEMP')
  GROUP BY ALL
"""

_ANSWERS = """
  SELECT session, participant, round, phase, {emo}
  FROM (SELECT {keys}, * EXCLUDE (file_path) FROM phase_surveys WHERE regexp_matches(file_path, '{rx}'))
  WHERE signal = 'response'
  QUALIFY row_number() OVER (PARTITION BY session, participant, round, phase
                             ORDER BY answered_at, {order}) = 1
""".format(emo=", ".join(_EMOTIONS), keys=_keys(), rx=_RX,
           order=", ".join(f"{e} NULLS FIRST" for e in _EMOTIONS))

#: four signal means and eleven emotions per phase
PHASE_FEATURES_SQL = f"""
SELECT m.session, m.participant, m.round, m.phase, hr_mean, eda_mean, temp_mean, bvp_mean,
       {", ".join("a." + e for e in _EMOTIONS)}
FROM ({_MEANS}) m LEFT JOIN ({_ANSWERS}) a USING (session, participant, round, phase)
"""

#: signals missing or all null in each surveyed phase
PHASE_GAPS_SQL = f"""
WITH f AS (
  SELECT {_keys()}, count(value) AS nonnull FROM ({_UNIQUE})
  WHERE regexp_matches(file_path, '{_RX}') GROUP BY file_path),
s AS (
  SELECT DISTINCT session, participant, round, phase
  FROM (SELECT {_keys()} FROM phase_surveys WHERE regexp_matches(file_path, '{_RX}')) WHERE signal = 'response'),
g AS (SELECT s.*, sig.signal FROM s CROSS JOIN (VALUES ('BVP'), ('EDA'), ('HR'), ('TEMP')) sig(signal))
SELECT g.session, g.participant, g.round, g.phase, g.signal,
       CASE WHEN f.nonnull IS NULL THEN 'absent' ELSE 'all_null' END AS reason
FROM g LEFT JOIN f USING (session, participant, round, phase, signal)
WHERE f.nonnull IS NULL OR f.nonnull = 0
"""

#: cleaned roster
PARTICIPANT_ROLES_SQL = r"""
SELECT session, upper(regexp_replace(participant_id, '^\s+|\s+$', '', 'g')) AS participant,
       CASE WHEN min(puzzler) = 1 AND max(puzzler) = 1 THEN 'solver'
            WHEN min(puzzler) = 0 AND max(puzzler) = 0 THEN 'instructor' END AS role,
       count(*) AS lines
FROM team_roster GROUP BY ALL
"""

#: phase features of solvers
SOLVER_PHASES_SQL = f"""
SELECT * FROM ({PHASE_FEATURES_SQL}) p
WHERE (session, participant) IN (SELECT (session, participant) FROM ({PARTICIPANT_ROLES_SQL}) WHERE role = 'solver')
"""

#: integer codes of session and participant
PHASE_KEY_CODES_SQL = f"""
WITH p AS ({PHASE_FEATURES_SQL})
SELECT session, participant, round, phase,
       CAST(dense_rank() OVER (ORDER BY session) - 1 AS INTEGER) AS session_code,
       CAST(dense_rank() OVER (ORDER BY participant) - 1 AS INTEGER) AS participant_code
FROM p
"""

#: highest and lowest frustration per session
EXTREME_PHASES_SQL = f"""
WITH p AS (SELECT * FROM ({PHASE_FEATURES_SQL}) WHERE frustrated IS NOT NULL)
SELECT session, 'max' AS kind, participant, round, phase, frustrated FROM p
QUALIFY row_number() OVER (PARTITION BY session ORDER BY frustrated DESC, participant, round, phase) = 1
UNION ALL
SELECT session, 'min', participant, round, phase, frustrated FROM p
QUALIFY row_number() OVER (PARTITION BY session ORDER BY frustrated, participant, round, phase) = 1
"""

#: ten bins of each emotion
EMOTION_HISTOGRAM_SQL = """
WITH p AS ({feats}),
l AS ({long}),
r AS (SELECT emotion, min(x) AS lo0, max(x) AS hi0 FROM l WHERE x IS NOT NULL GROUP BY emotion),
g AS (SELECT emotion, CASE WHEN lo0 < hi0 THEN lo0 ELSE lo0 - 0.5 END AS lo,
             CASE WHEN lo0 < hi0 THEN hi0 ELSE hi0 + 0.5 END AS hi, lo0 = hi0 AS c FROM r),
b AS (SELECT l.emotion, CASE WHEN c THEN 5 ELSE least(9, CAST(floor((x - lo) / ((hi - lo) / 10)) AS INT)) END AS bin
      FROM l JOIN g USING (emotion) WHERE x IS NOT NULL),
k AS (SELECT emotion, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT g.emotion, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 10) AS lower,
       CASE WHEN i = 9 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS upper, coalesce(k.n, 0) AS count
FROM g CROSS JOIN range(10) t(i) LEFT JOIN k ON k.emotion = g.emotion AND k.bin = i
""".format(feats=PHASE_FEATURES_SQL,
           long=" UNION ALL ".join(f"SELECT '{e}' AS emotion, CAST({e} AS DOUBLE) AS x FROM p" for e in _EMOTIONS))

_RECS = f"SELECT file_path, count(*) AS r, {_keys()} FROM ({_UNIQUE}) WHERE regexp_matches(file_path, '{_RX}') GROUP BY file_path"

#: recordings trimmed to the scaled 290 to 300 second window
TRIM_RECORDINGS_SQL = f"""
WITH recs AS (SELECT *, CAST(r AS DOUBLE) / {_RATE} AS seconds FROM ({_RECS}) WHERE signal IN ('BVP', 'EDA', 'HR', 'TEMP')),
m AS (SELECT max(seconds) AS med FROM recs),
sc AS (SELECT CASE WHEN med < sqrt(10) THEN 1 WHEN med < sqrt(1000) THEN 10 WHEN med < sqrt(30000) THEN 100
                   ELSE 300 END / 300.0 AS scale FROM m),
u AS (SELECT u.file_path, u.row_index, u.value, recs.r, {_RATE.replace('signal', 'recs.signal')} AS rate,
             row_number() OVER (PARTITION BY u.file_path ORDER BY u.row_index) - 1 AS step
      FROM ({_UNIQUE}) u JOIN recs USING (file_path))
SELECT file_path, row_index, step, value FROM u, sc
WHERE r >= 290 * scale * rate AND step < 300 * scale * rate
"""

#: HR phase-3 steps present in every trimmed recording
ALIGN_RECORDINGS_SQL = f"""
WITH t AS (SELECT *, {_keys()} FROM ({TRIM_RECORDINGS_SQL})),
s AS (SELECT * FROM t WHERE signal = 'HR' AND phase = 3),
c AS (SELECT step FROM s GROUP BY step HAVING count(DISTINCT file_path) = (SELECT count(DISTINCT file_path) FROM s))
SELECT file_path, step, value FROM s WHERE step IN (SELECT step FROM c)
"""

#: one ordered vector per aligned recording
RECORDING_VECTORS_SQL = f"""
SELECT regexp_extract(file_path, '{_RX}', 1) AS session, regexp_extract(file_path, '{_RX}', 2) AS participant,
       CAST(regexp_extract(file_path, '{_RX}', 3) AS INTEGER) AS round,
       list(value ORDER BY step) AS values
FROM ({ALIGN_RECORDINGS_SQL}) GROUP BY file_path
"""

#: change of each measure since the first phase of its round, per role
ROLE_REACTIONS_SQL = f"""
WITH v AS (
  UNPIVOT (SELECT session, participant, round, phase, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in ["hr_mean", "eda_mean", "temp_mean", "bvp_mean", *_EMOTIONS])}
           FROM ({PHASE_FEATURES_SQL}))
  ON hr_mean, eda_mean, temp_mean, bvp_mean, {", ".join(_EMOTIONS)} INTO NAME measure VALUE x)
SELECT role, b.phase, b.measure, count(*) AS changes, avg(b.x - a.x) AS mean_change, stddev_samp(b.x - a.x) AS sd_change
FROM v b JOIN v a USING (session, participant, round, measure) JOIN ({PARTICIPANT_ROLES_SQL}) r USING (session, participant)
WHERE a.phase = 1 AND b.phase IN (2, 3) AND role IS NOT NULL GROUP BY ALL
"""

#: means of the four signals in every second of a phase
SIGNAL_TIMELINE_SQL = f"""
WITH s AS (
  SELECT {_keys()}, value, time FROM ({_UNIQUE}) WHERE regexp_matches(file_path, '{_RX}')),
t AS (
  SELECT *, epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY session, participant, round, phase) AS since
  FROM s WHERE signal IN ('BVP', 'EDA', 'HR', 'TEMP'))
SELECT session, participant, round, phase, since // 1000000 AS second,
       avg(value) FILTER (WHERE signal = 'HR') AS hr, avg(value) FILTER (WHERE signal = 'EDA') AS eda,
       avg(value) FILTER (WHERE signal = 'TEMP') AS temp, avg(value) FILTER (WHERE signal = 'BVP') AS bvp
FROM t GROUP BY ALL
"""
