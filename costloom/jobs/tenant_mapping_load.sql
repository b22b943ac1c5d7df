WITH checked AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS row_no,
        CASE
            WHEN principal_type NOT IN ('SP', 'USER', 'GROUP') THEN 'BAD_TYPE'
            WHEN effective_to <= effective_from THEN 'BAD_PERIOD'
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM tenant_key_mapping GROUP BY ALL)
)
SELECT * EXCLUDE (row_no, fault),
    ifnull(fault, if(EXISTS (
        FROM checked AS other
        WHERE other.fault IS NULL
            AND other.row_no <> this.row_no
            AND other.principal_name = this.principal_name
            AND ifnull(other.effective_from < this.effective_to, true)
            AND ifnull(this.effective_from < other.effective_to, true)
    ), 'OVERLAP', 'LOADED')) AS status
FROM checked AS this
