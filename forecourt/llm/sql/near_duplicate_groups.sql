-- uses: document_words
WITH RECURSIVE pairs AS (
    SELECT DISTINCT row_no,
           unnest(list_zip(lower_words[:greatest(len(lower_words) - 1, 1)], lower_words[2:])) AS shingle
    FROM document_words
), holders AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM pairs
), sets AS (
    SELECT row_no, doc_id, count(size) AS n_shingles FROM document_words LEFT JOIN holders USING (row_no) GROUP BY ALL
), links AS (
    SELECT a.row_no AS one, b.row_no AS other
    FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links ON one = row_no
)
SELECT s.doc_id, n_shingles, component_id, s.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets s JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
