"""The notice digests in DuckDB SQL, for the tests to compare with."""

REQUESTS = """
WITH requests AS (
    SELECT DISTINCT event_def, run_time::DATE AS run_day, template_output FROM trigger_event
    WHERE event_def IS NOT NULL AND run_time IS NOT NULL
)"""

BODY = "coalesce(string_agg(data, '' ORDER BY id), '')"


def document(body: str) -> str:
    """The expression for a notice document around a body."""
    return f"""'<?xml version=''1.0'' encoding=''UTF-8''?>' || chr(10)
               || '<file type=''notice''>' || {body} || '</file>'"""


MATCHED_OUTPUTS = f"""{REQUESTS}
SELECT event_def, run_day, id AS output_id, coalesce(data, '') AS data
FROM requests JOIN event_output ON id = template_output
"""

NOTICE_DIGEST = f"""{REQUESTS}
SELECT event_def, run_day, count(id) AS n_outputs, {document(BODY)} AS xml
FROM requests LEFT JOIN event_output ON id = template_output
GROUP BY event_def, run_day
"""

NOTICE_DIGEST_PARTS = f"""{REQUESTS}
SELECT event_def, run_day, coalesce(id, 0) >> 12 AS part, count(id) AS n_outputs, {BODY} AS body
FROM requests LEFT JOIN event_output ON id = template_output
GROUP BY event_def, run_day, part
QUALIFY n_outputs > 0 OR sum(n_outputs) OVER (PARTITION BY event_def, run_day) = 0
"""

EXPORT_NOTICE_FILES = f"""
SELECT event_def, run_day,
       event_def || '_' || run_day || '_' || sha256(xml)[:16] || '.xml' AS file_name,
       n_outputs, strlen(xml) AS n_bytes, sha256(xml) AS sha256
FROM ({NOTICE_DIGEST})
"""

NOTICE_DIGEST_DAYS_BACK = f"""{REQUESTS}
SELECT event_def, '2016-06-30' AS ymd, '06-30-2016' AS mdy, count(id) AS n_outputs,
       {document(BODY)} AS xml
FROM (SELECT DISTINCT event_def FROM trigger_event WHERE event_def IS NOT NULL)
LEFT JOIN (FROM requests WHERE run_day = DATE '2016-06-30') USING (event_def)
LEFT JOIN event_output ON id = template_output
GROUP BY event_def
"""
