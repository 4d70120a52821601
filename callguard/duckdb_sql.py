"""Independent SQL statements of what the reports compute, in DuckDB's dialect.

Each constant is one query over views named after the tables (``interactions``,
``reps``, ...). They take other routes than the Spark operators where it matters: a
self-join for repeat contacts and plain global windows for orderings. Tests run them
on DuckDB and compare their rows with the reports'.
"""

from __future__ import annotations

_WS = r"[\s\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    s = f"lower({_strip(x)})"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?((\\d+\\.?\\d*|\\.\\d+)(e[+-]?\\d+)?|inf(inity)?)') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _flag(x: str) -> str:
    s = f"lower({_strip(x)})"
    return (
        f"(CASE WHEN {s} IN ('1','true','t','yes','y') THEN 1 "
        f"WHEN coalesce({_num(x)} > 0, false) THEN 1 ELSE 0 END)"
    )


def _ts(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,6}})?)?)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
        f"THEN TRY_CAST(regexp_replace({s}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP) END)"
    )


def _valid(x: str) -> str:
    return f"coalesce(lower({_strip(x)}) NOT IN ('', 'nan', 'none', 'null', 'unknown', 'n/a'), false)"


def _label(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {s} IS NULL OR {s} IN ('', 'nan', 'none', 'None') THEN 'UNKNOWN' ELSE {s} END)"


def _token(x: str, prefix: str, salt: str = "s") -> str:
    return f"('{prefix}' || substr(sha256('{salt}|' || coalesce({_strip(x)}, '')), 1, 16))"


# Every call with coerced values, rule flags and any_flag (quarantine_all policy).
GATED_CTE = f"""
coerced AS (
  SELECT *,
         {_ts('"timestamp"')} AS ts,
         {_flag('callback_flag')} AS cb, {_flag('cleanup_flag')} AS cl,
         {_flag('port_out_flag')} AS po, {_flag('dacc30_flag')} AS dacc,
         {_num('CRT_seconds')} AS crt,
         {_valid('interaction_id')} AS key_valid
  FROM interactions
),
gated AS (
  SELECT *,
         key_valid AND count(*) OVER (PARTITION BY interaction_id) > 1 AS dup,
         ts IS NULL OR customer_phone IS NULL OR crt IS NULL OR crt < 0 OR crt > 21600
           OR (key_valid AND count(*) OVER (PARTITION BY interaction_id) > 1) AS any_flag
  FROM coerced
)"""

# The clean calls, pseudonymized, with repeat counts by self-join and scores.
SCORED_CTE = GATED_CTE + f""",
clean AS (
  SELECT row_seq, {_token('interaction_id', 'int_')} AS interaction_id,
         {_token('customer_phone', 'cust_')} AS customer_phone,
         {_label('rep_id')} AS rep_id, {_label('ivr_reason')} AS ivr_reason,
         ts, cb AS callback_flag, cl AS cleanup_flag, po AS port_out_flag, dacc AS flag_30DACC,
         crt AS crt_value, ai_call_summary, interaction_id_original
  FROM gated WHERE NOT any_flag
),
repeats AS (
  SELECT a.row_seq, count(b.row_seq) AS repeat_count_in_window
  FROM clean a LEFT JOIN clean b
    ON a.customer_phone = b.customer_phone
   AND (b.ts < a.ts OR (b.ts = a.ts AND b.row_seq < a.row_seq))
   AND b.ts >= a.ts - INTERVAL 72 HOUR
  GROUP BY a.row_seq
),
scored AS (
  SELECT c.*, r.repeat_count_in_window,
         CAST(r.repeat_count_in_window > 0 AS INTEGER) AS is_repeat_contact,
         least(greatest((crt_value - 480.0) / 420.0, 0.0), 1.0) AS crt_risk
  FROM clean c JOIN repeats r USING (row_seq)
),
scored2 AS (
  SELECT *,
         CAST(0.30 AS DOUBLE) * flag_30DACC + CAST(0.20 AS DOUBLE) * cleanup_flag
         + CAST(0.20 AS DOUBLE) * port_out_flag + CAST(0.15 AS DOUBLE) * is_repeat_contact
         + CAST(0.15 AS DOUBLE) * crt_risk AS drift_score,
         CASE WHEN port_out_flag = 1 THEN 'Port-Out'
              WHEN flag_30DACC = 1 THEN 'Delayed Deactivation (30DACC)'
              WHEN cleanup_flag = 1 THEN 'Cleanup / Correction'
              WHEN callback_flag = 1 THEN 'Callback / Follow-up'
              ELSE 'Resolved / No Follow-up Observed' END AS final_disposition
  FROM scored
)"""

COERCE_FLAG_SQL = f"""
SELECT row_seq, {_flag('callback_flag')} AS callback_flag, {_flag('cleanup_flag')} AS cleanup_flag,
       {_flag('port_out_flag')} AS port_out_flag, {_flag('dacc30_flag')} AS flag_30DACC
FROM interactions"""

COERCE_TIMESTAMP_SQL = f'SELECT row_seq, {_ts(chr(34) + "timestamp" + chr(34))} AS ts FROM interactions'

COERCE_NUMERIC_SQL = f"SELECT row_seq, {_num('CRT_seconds')} AS crt_value FROM interactions"

VALID_KEY_SQL = f"SELECT row_seq, interaction_id, {_valid('interaction_id')} AS key_valid FROM interactions"

CLEAN_IDS_SQL = f"SELECT row_seq, {_label('rep_id')} AS rep_id, {_label('ivr_reason')} AS ivr_reason FROM interactions"

SALTED_HASH_SQL = f"""
SELECT row_seq, sha256('s|' || coalesce({_strip('customer_phone')}, '')) AS phone_digest,
       sha256('s|' || coalesce({_strip('interaction_id')}, '')) AS id_digest
FROM interactions"""

DEDUPE_QUARANTINE_ALL_SQL = f"""
WITH {GATED_CTE.strip()}
SELECT row_seq, dup AS flag_duplicate_interaction_id FROM gated"""

DEDUPE_KEEP_FIRST_SQL = f"""
WITH {GATED_CTE.strip()}
SELECT row_seq, key_valid AND row_number() OVER (
         PARTITION BY interaction_id ORDER BY ts ASC NULLS LAST, row_seq) > 1 AS flag_duplicate_interaction_id
FROM gated"""

DEDUPE_KEEP_LATEST_SQL = f"""
WITH {GATED_CTE.strip()}
SELECT row_seq, key_valid AND row_number() OVER (
         PARTITION BY interaction_id ORDER BY ts DESC NULLS LAST, row_seq) > 1 AS flag_duplicate_interaction_id
FROM gated"""

INTEGRITY_GATE_SQL = f"""
WITH {GATED_CTE.strip()}
SELECT row_seq, interaction_id, false AS flag_missing_required_column,
       ts IS NULL AS flag_missing_timestamp, customer_phone IS NULL AS flag_missing_customer_phone,
       ts IS NULL AS flag_bad_timestamp_parse, false AS flag_nonbinary_callback_flag,
       false AS flag_nonbinary_cleanup_flag, false AS flag_nonbinary_port_out_flag,
       crt IS NULL AS flag_missing_crt, coalesce(crt < 0 OR crt > 21600, false) AS flag_crt_out_of_range,
       dup AS flag_duplicate_interaction_id, any_flag
FROM gated"""

DUPLICATE_STATS_SQL = f"""
WITH k AS (SELECT interaction_id, count(*) AS n FROM interactions
           WHERE {_valid('interaction_id')} GROUP BY interaction_id HAVING count(*) > 1)
SELECT count(*) AS duplicate_ids_count, coalesce(sum(n), 0)::BIGINT AS duplicate_rows_involved,
       coalesce(sum(n), 0)::BIGINT AS duplicate_rows_removed_extras, true AS unique_key_present,
       'quarantine_all' AS dupe_policy
FROM k"""

TRUST_SIGNAL_RUN_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT row_seq, interaction_id, customer_phone, rep_id, ivr_reason, ts, callback_flag, cleanup_flag,
       port_out_flag, flag_30DACC, repeat_count_in_window, is_repeat_contact, final_disposition,
       crt_value, crt_risk, drift_score, ai_call_summary, interaction_id_original
FROM scored2"""

REPEAT_CONTACTS_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT row_seq, repeat_count_in_window, is_repeat_contact FROM scored2"""

_MEASURES = """count(interaction_id) AS calls, avg(callback_flag) AS cbr, avg(cleanup_flag) AS cds,
       avg(flag_30DACC) AS dacc30, avg(port_out_flag) AS por, avg(is_repeat_contact) AS repeat_rate,
       avg(drift_score) AS drift_score_avg, avg(crt_value) AS crt_avg,
       quantile_cont(crt_value, 0.9) AS crt_p90,
       avg(CASE WHEN crt_value > 900 THEN 1.0 ELSE 0.0 END) AS crt_over_rate,
       avg(crt_risk) AS crt_risk_avg"""

_TRUST = """1.0 - (CAST(0.25 AS DOUBLE) * dacc30 + CAST(0.20 AS DOUBLE) * cds + CAST(0.25 AS DOUBLE) * por
             + CAST(0.15 AS DOUBLE) * repeat_rate + CAST(0.15 AS DOUBLE) * crt_risk_avg)"""

REP_SUMMARY_SQL = f"""
WITH {SCORED_CTE.strip()},
g AS (SELECT rep_id, {_MEASURES} FROM scored2 GROUP BY rep_id)
SELECT *, {_TRUST} AS trust_score FROM g"""

IVR_SUMMARY_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT ivr_reason, {_MEASURES} FROM scored2 GROUP BY ivr_reason"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT customer_phone, count(interaction_id) AS calls, max(port_out_flag) AS any_port_out,
       max(flag_30DACC) AS any_30dacc, max(cleanup_flag) AS any_cleanup, max(callback_flag) AS any_callback,
       avg(drift_score) AS avg_drift, min(ts) AS first_ts, max(ts) AS last_ts
FROM scored2 GROUP BY customer_phone"""

OVERALL_KPIS_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT count(*) AS rows, avg(callback_flag) AS callback_rate, avg(cleanup_flag) AS cleanup_rate,
       avg(flag_30DACC) AS dacc30_rate, avg(port_out_flag) AS port_out_rate,
       avg(is_repeat_contact) AS repeat_rate, avg(drift_score) AS drift_avg, avg(crt_value) AS crt_avg,
       quantile_cont(crt_value, 0.9) AS crt_p90,
       avg(CASE WHEN crt_value > 900 THEN 1.0 ELSE 0.0 END) AS crt_over_rate, avg(crt_risk) AS crt_risk_avg
FROM scored2"""

DRIFT_CONCENTRATION_CALLS_SQL = f"""
WITH {SCORED_CTE.strip()},
o AS (SELECT drift_score, row_number() OVER (ORDER BY drift_score DESC, row_seq) AS pos,
             count(*) OVER () AS n FROM scored2),
p AS (SELECT max(n) AS n, greatest(1, ceil(0.1 * max(n)))::BIGINT AS k, sum(drift_score) AS total FROM o)
SELECT p.n, p.k, CASE WHEN p.total = 0 THEN 0.0
       ELSE (SELECT sum(drift_score) FROM o WHERE pos <= p.k) / p.total END AS share
FROM p"""

CUSTOMER_PARETO_SQL = f"""
WITH {SCORED_CTE.strip()},
c AS (SELECT customer_phone, count(interaction_id) AS calls FROM scored2 GROUP BY customer_phone)
SELECT row_number() OVER w AS position, customer_phone, calls,
       sum(calls) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_calls,
       sum(calls) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(calls) OVER () AS cum_calls_pct,
       row_number() OVER w / count(*) OVER () AS cust_pct
FROM c WINDOW w AS (ORDER BY calls DESC, customer_phone)"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (SELECT row_seq, interaction_id, {_ts('"timestamp"')} AS ts, received_at FROM interactions)
SELECT row_seq, interaction_id, ts, received_at,
       epoch_us(received_at - ts) / 3600000000.0 AS lag_hours
FROM t WHERE ts IS NOT NULL AND received_at - ts > INTERVAL 24 HOUR"""

DUPLICATE_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT interaction_id, count(*) AS copies,
         count(DISTINCT (interaction_id, "timestamp", rep_id, customer_phone, account_number, first_name,
                         last_name, ivr_reason, callback_flag, cleanup_flag, port_out_flag, dacc30_flag,
                         CRT_seconds, ai_call_summary, rep_memo, full_transcript,
                         interaction_id_original)) AS distinct_versions
  FROM interactions WHERE {_valid('interaction_id')} GROUP BY interaction_id HAVING count(*) > 1)
SELECT interaction_id, copies, distinct_versions, distinct_versions > 1 AS conflicting FROM v"""

DAILY_REP_KPIS_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT rep_id, CAST(ts AS DATE) AS call_date, count(*) AS calls, avg(callback_flag) AS cbr,
       avg(cleanup_flag) AS cds, avg(flag_30DACC) AS dacc30, avg(port_out_flag) AS por,
       avg(is_repeat_contact) AS repeat_rate, avg(drift_score) AS drift_score_avg
FROM scored2 GROUP BY rep_id, CAST(ts AS DATE)"""

TEAM_SITE_SUMMARY_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT coalesce(r.team, 'UNROSTERED') AS team, coalesce(r.site, 'UNROSTERED') AS site,
       count(*) AS calls, count(DISTINCT s.rep_id) AS reps, avg(callback_flag) AS cbr,
       avg(cleanup_flag) AS cds, avg(flag_30DACC) AS dacc30, avg(port_out_flag) AS por,
       avg(is_repeat_contact) AS repeat_rate, avg(drift_score) AS drift_score_avg
FROM scored2 s LEFT JOIN reps r ON s.rep_id = r.rep_id
GROUP BY 1, 2"""

IVR_CATEGORY_SUMMARY_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT coalesce(i.category, 'unmapped') AS category, count(*) AS calls, avg(port_out_flag) AS por,
       avg(flag_30DACC) AS dacc30, avg(drift_score) AS drift_score_avg
FROM scored2 s LEFT JOIN ivr_reasons i ON s.ivr_reason = i.ivr_reason
GROUP BY 1"""

UNROSTERED_REPS_SQL = f"""
WITH {SCORED_CTE.strip()}
SELECT rep_id, count(*) AS calls, min(ts) AS first_ts, max(ts) AS last_ts
FROM scored2 WHERE rep_id NOT IN (SELECT rep_id FROM reps WHERE rep_id IS NOT NULL)
GROUP BY rep_id"""

SUPERVISOR_ROLLUP_SQL = f"""
WITH {SCORED_CTE.strip()},
g AS (
  SELECT coalesce(r.supervisor_rep_id, r.rep_id) AS supervisor_rep_id, count(DISTINCT s.rep_id) AS reps,
         count(s.interaction_id) AS calls, avg(cleanup_flag) AS cds, avg(flag_30DACC) AS dacc30,
         avg(port_out_flag) AS por, avg(is_repeat_contact) AS repeat_rate, avg(crt_risk) AS crt_risk_avg
  FROM scored2 s JOIN reps r ON s.rep_id = r.rep_id
  GROUP BY 1)
SELECT supervisor_rep_id, reps, calls, {_TRUST} AS trust_score FROM g"""

ORPHAN_UPDATES_SQL = f"""
WITH {GATED_CTE.strip()}
SELECT u.update_id, u.interaction_id, u.updated_at,
       CASE WHEN u.interaction_id IN (SELECT interaction_id FROM interactions WHERE interaction_id IS NOT NULL)
            THEN 'quarantined_call' ELSE 'no_call' END AS reason
FROM interaction_updates u
WHERE u.interaction_id NOT IN (SELECT interaction_id FROM gated WHERE NOT any_flag AND interaction_id IS NOT NULL)"""

CONTACT_EPISODES_SQL = f"""
WITH {SCORED_CTE.strip()},
o AS (SELECT *, lag(ts) OVER (PARTITION BY customer_phone ORDER BY ts, row_seq) AS prev_ts FROM scored2),
e AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 72 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_phone ORDER BY ts, row_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no FROM o)
SELECT customer_phone, CAST(episode_no AS INTEGER) AS episode_no, count(*) AS calls, min(ts) AS first_ts,
       max(ts) AS last_ts, max(port_out_flag) AS any_port_out, sum(drift_score) AS drift_sum
FROM e GROUP BY customer_phone, episode_no"""

REP_WEEKLY_TREND_SQL = f"""
WITH {SCORED_CTE.strip()},
w AS (
  SELECT rep_id, CAST(date_trunc('week', ts) AS DATE) AS week_start, count(*) AS calls,
         avg(flag_30DACC) AS dacc30, avg(cleanup_flag) AS cds, avg(port_out_flag) AS por,
         avg(is_repeat_contact) AS repeat_rate, avg(crt_risk) AS crt_risk_avg, avg(drift_score) AS drift_score_avg
  FROM scored2 GROUP BY 1, 2),
t AS (SELECT *, {_TRUST} AS trust_score FROM w)
SELECT t.rep_id, t.week_start, isoyear(t.week_start) AS iso_year, weekofyear(t.week_start) AS iso_week,
       t.calls, t.dacc30, t.cds, t.por, t.repeat_rate, t.crt_risk_avg, t.drift_score_avg, t.trust_score,
       p.trust_score AS prev_trust_score, t.trust_score - p.trust_score AS trust_change
FROM t LEFT JOIN t p ON p.rep_id = t.rep_id AND p.week_start + 7 = t.week_start"""

REASON_TRANSITION_SQL = f"""
WITH {SCORED_CTE.strip()},
o AS (SELECT ivr_reason, ts,
             lead(ts) OVER (PARTITION BY customer_phone ORDER BY ts, row_seq) AS next_ts,
             lead(ivr_reason) OVER (PARTITION BY customer_phone ORDER BY ts, row_seq) AS next_ivr_reason
      FROM scored2),
p AS (SELECT ivr_reason, next_ivr_reason, count(*) AS transitions FROM o
      WHERE next_ts IS NOT NULL AND next_ts - ts <= INTERVAL 72 HOUR GROUP BY 1, 2),
c AS (SELECT ivr_reason, count(*) AS reason_calls FROM scored2 GROUP BY 1)
SELECT p.ivr_reason, p.next_ivr_reason, p.transitions, c.reason_calls,
       CAST(p.transitions AS DOUBLE) / c.reason_calls AS transition_rate
FROM p JOIN c ON p.ivr_reason IS NOT DISTINCT FROM c.ivr_reason"""

_UPDATE_FIELDS = (("callback_flag", "cb", "callback_flips"), ("cleanup_flag", "cl", "cleanup_flips"),
                  ("port_out_flag", "po", "port_out_flips"), ("dacc30_flag", "dacc", "dacc30_flips"))

UPDATE_AUDIT_SQL = f"""
WITH {GATED_CTE.strip()},
clean AS (SELECT interaction_id, cb, cl, po, dacc, crt FROM gated WHERE NOT any_flag),
u AS (
  SELECT *, {_strip('changed_by')} AS src, coalesce(lower({_strip('change_type')}) = 'delete', false) AS del,
         CAST(callback_flag IS NOT NULL AS INT) + CAST(cleanup_flag IS NOT NULL AS INT)
         + CAST(port_out_flag IS NOT NULL AS INT) + CAST(dacc30_flag IS NOT NULL AS INT)
         + CAST(CRT_seconds IS NOT NULL AS INT) AS n_set
  FROM interaction_updates),
r AS (
  SELECT *, row_number() OVER (
           PARTITION BY interaction_id, lower({_strip('change_type')}), callback_flag, cleanup_flag,
                        port_out_flag, dacc30_flag, CRT_seconds, src
           ORDER BY updated_at, update_id) > 1 AS resent
  FROM u),
j AS (
  SELECT r.update_id, any_value(r.src) AS src, any_value(r.del) AS del, any_value(r.n_set) AS n_set,
         any_value(r.resent) AS resent, count(c.interaction_id) > 0 AS matched,
         {", ".join(f"bool_or(r.{f} IS NOT NULL AND {_flag('r.' + f)} IS DISTINCT FROM c.{v}) AS {v}_x"
                    for f, v, _ in _UPDATE_FIELDS)},
         bool_or(r.CRT_seconds IS NOT NULL AND {_num('r.CRT_seconds')} IS DISTINCT FROM c.crt) AS crt_x
  FROM r LEFT JOIN clean c ON r.interaction_id = c.interaction_id
  GROUP BY r.update_id),
a AS (SELECT *, matched AND NOT resent AND (del OR n_set > 0) AS applied FROM j)
SELECT src AS changed_by, count(*) AS changes, sum(CAST(NOT del AS INT)) AS upserts,
       sum(CAST(del AS INT)) AS deletes, sum(CAST(NOT del AND n_set = 0 AS INT)) AS empty_changes,
       sum(CAST(resent AS INT)) AS resent, sum(CAST(NOT matched AS INT)) AS orphaned,
       sum(CAST(applied AS INT)) AS applied,
       {", ".join(f"sum(CAST(applied AND NOT del AND {v}_x AS INT)) AS {name}" for _f, v, name in _UPDATE_FIELDS)},
       sum(CAST(applied AND NOT del AND crt_x AS INT)) AS crt_changes
FROM a GROUP BY src"""

QUARANTINE_BY_REP_SQL = f"""
WITH {GATED_CTE.strip()},
g AS (
  SELECT {_label('rep_id')} AS rep_id, CAST(ts AS DATE) AS call_date, count(*) AS rows,
         count(*) FILTER (WHERE any_flag) AS quarantined,
         0 AS flag_missing_required_column,
         count(*) FILTER (WHERE ts IS NULL) AS flag_missing_timestamp,
         count(*) FILTER (WHERE customer_phone IS NULL) AS flag_missing_customer_phone,
         count(*) FILTER (WHERE ts IS NULL) AS flag_bad_timestamp_parse,
         0 AS flag_nonbinary_callback_flag, 0 AS flag_nonbinary_cleanup_flag, 0 AS flag_nonbinary_port_out_flag,
         count(*) FILTER (WHERE crt IS NULL) AS flag_missing_crt,
         count(*) FILTER (WHERE crt < 0 OR crt > 21600) AS flag_crt_out_of_range,
         count(*) FILTER (WHERE dup) AS flag_duplicate_interaction_id
  FROM gated GROUP BY 1, 2)
SELECT g.rep_id, g.call_date, coalesce(r.team, 'UNROSTERED') AS team, coalesce(r.site, 'UNROSTERED') AS site,
       g.rows, g.quarantined, CAST(g.quarantined AS DOUBLE) / g.rows AS quarantine_rate,
       g.flag_missing_required_column, g.flag_missing_timestamp, g.flag_missing_customer_phone,
       g.flag_bad_timestamp_parse, g.flag_nonbinary_callback_flag, g.flag_nonbinary_cleanup_flag,
       g.flag_nonbinary_port_out_flag, g.flag_missing_crt, g.flag_crt_out_of_range, g.flag_duplicate_interaction_id
FROM g LEFT JOIN reps r ON g.rep_id = r.rep_id"""

REP_CASE_MIX_SQL = f"""
WITH {SCORED_CTE.strip()},
r AS (SELECT ivr_reason, avg(drift_score) AS m FROM scored2 GROUP BY ivr_reason)
SELECT s.rep_id, count(*) AS calls, count(DISTINCT s.ivr_reason) AS reasons, avg(s.drift_score) AS drift_avg,
       avg(r.m) AS expected_drift_avg, avg(s.drift_score) - avg(r.m) AS drift_vs_mix
FROM scored2 s JOIN r ON s.ivr_reason IS NOT DISTINCT FROM r.ivr_reason
GROUP BY s.rep_id"""

# Report name -> statement.
ALL = {
    "coerce_flag": COERCE_FLAG_SQL,
    "coerce_timestamp": COERCE_TIMESTAMP_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "valid_key": VALID_KEY_SQL,
    "clean_ids": CLEAN_IDS_SQL,
    "salted_hash": SALTED_HASH_SQL,
    "dedupe_quarantine_all": DEDUPE_QUARANTINE_ALL_SQL,
    "dedupe_keep_first": DEDUPE_KEEP_FIRST_SQL,
    "dedupe_keep_latest": DEDUPE_KEEP_LATEST_SQL,
    "integrity_gate": INTEGRITY_GATE_SQL,
    "duplicate_stats": DUPLICATE_STATS_SQL,
    "trust_signal_run": TRUST_SIGNAL_RUN_SQL,
    "repeat_contacts": REPEAT_CONTACTS_SQL,
    "rep_summary": REP_SUMMARY_SQL,
    "ivr_summary": IVR_SUMMARY_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "overall_kpis": OVERALL_KPIS_SQL,
    "drift_concentration_calls": DRIFT_CONCENTRATION_CALLS_SQL,
    "customer_pareto": CUSTOMER_PARETO_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
    "daily_rep_kpis": DAILY_REP_KPIS_SQL,
    "team_site_summary": TEAM_SITE_SUMMARY_SQL,
    "ivr_category_summary": IVR_CATEGORY_SUMMARY_SQL,
    "unrostered_reps": UNROSTERED_REPS_SQL,
    "supervisor_rollup": SUPERVISOR_ROLLUP_SQL,
    "orphan_updates": ORPHAN_UPDATES_SQL,
    "contact_episodes": CONTACT_EPISODES_SQL,
    "rep_weekly_trend": REP_WEEKLY_TREND_SQL,
    "reason_transition": REASON_TRANSITION_SQL,
    "update_audit": UPDATE_AUDIT_SQL,
    "quarantine_by_rep": QUARANTINE_BY_REP_SQL,
    "rep_case_mix": REP_CASE_MIX_SQL,
}
