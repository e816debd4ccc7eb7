"""Shared fragments of the DuckDB reference queries that state what jobs return.

Views are registered under the table names. Times are compared as UTC
wall-clock timestamps.
"""

SPLIT_HASH = "(('0x' || substr(md5('20:' || CAST(udi AS VARCHAR)), 1, 8))::BIGINT % 10000)"

SPLIT_LABEL = (f"CASE WHEN {SPLIT_HASH} < 7000 THEN 'train' "
               f"WHEN {SPLIT_HASH} < 8500 THEN 'test' ELSE 'stream' END")

ACCEPTED = ("type IN ('L', 'M', 'H') "
            "AND air_temperature_k IS NOT NULL AND NOT isnan(air_temperature_k) "
            "AND process_temperature_k IS NOT NULL AND NOT isnan(process_temperature_k) "
            "AND rotational_speed_rpm IS NOT NULL AND torque_nm IS NOT NULL AND NOT isnan(torque_nm) "
            "AND tool_wear_min IS NOT NULL AND machine_failure IS NOT NULL")

PREPARED = f"""prepared AS (
  SELECT udi AS UDI,
         air_temperature_k AS Air_temperature_K,
         process_temperature_k AS Process_temperature_K,
         rotational_speed_rpm AS Rotational_speed_rpm,
         torque_nm AS Torque_Nm,
         tool_wear_min AS Tool_wear_min,
         CASE type WHEN 'L' THEN 0 WHEN 'M' THEN 1 WHEN 'H' THEN 2 END AS Type_encoded,
         machine_failure AS Machine_failure,
         {SPLIT_LABEL} AS split,
         ts
  FROM readings
  WHERE {ACCEPTED}
)"""


def logit(shift: str = "0.0") -> str:
    return ("round(0.92::DOUBLE * Air_temperature_K - 0.93::DOUBLE * Process_temperature_K"
            " - 0.014::DOUBLE * Rotational_speed_rpm + 0.04::DOUBLE * Torque_Nm"
            " + 0.0165::DOUBLE * Tool_wear_min - 0.15::DOUBLE * Type_encoded"
            f" + (27.8::DOUBLE + {shift}), 4)")


def probability(shift: str = "0.0") -> str:
    return f"(1.0 / (1.0 + exp(-{logit(shift)})))"


SCORED_TEST = f"""{PREPARED},
scored AS (
  SELECT UDI, {probability()} AS probability, Machine_failure AS label
  FROM prepared WHERE split = 'test'
)"""

COUNTS = """counts AS (
  SELECT count(*) FILTER (WHERE label = 0 AND probability <= 0.5) AS tn,
         count(*) FILTER (WHERE label = 0 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability <= 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp,
         count(*) AS n
  FROM scored
)"""

PREDICTION_LINES = """preds AS (
  SELECT event_id, ts, j,
         CASE WHEN json_type(j, '$.input_id') = 'VARCHAR' THEN json_extract_string(j, '$.input_id')
              ELSE CAST(json_extract(j, '$.input_id') AS VARCHAR) END AS input_id,
         CAST(json_extract(j, '$.prediction') AS INTEGER) AS prediction,
         CAST(json_extract(j, '$.probability') AS DOUBLE) AS probability,
         json_extract_string(j, '$.status') AS status,
         json_extract_string(j, '$.model_version') AS model_version
  FROM (SELECT event_id, timezone('UTC', ts) AS ts,
               substr(message, strpos(message, 'PREDICTION: ') + 12) AS j
        FROM handler_logs
        WHERE strpos(message, 'PREDICTION:') > 0 AND strpos(message, 'PREDICTION: ') > 0)
  WHERE json_valid(j) AND json_type(j) = 'OBJECT'
)"""
