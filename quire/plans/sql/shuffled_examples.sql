-- Example lines in the seed-0 hashed order with positions.
WITH t AS (
  SELECT line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS tline,
    regexp_split_to_array(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '[ \t\r\n]+')[1] AS doc_id
  FROM example_lines
)
SELECT row_number() OVER (ORDER BY md5('0:' || doc_id), doc_id, tline) AS pos, doc_id, line FROM t
