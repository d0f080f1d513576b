-- uses: document_words
-- The baseline's columns of language_model_scores. The empty token is a text's end.
WITH folds AS (
    -- CRC-32 of the id's digits: take in a byte, then shift out eight bits (marked -1), and so on.
    SELECT *, xor(4294967295, list_reduce(
               flatten([list_resize([ascii(digit)::BIGINT], 9, -1) FOR digit IN split(doc_id::VARCHAR, '')]),
               lambda crc, step: if(step < 0, xor(crc >> 1, (crc & 1) * 3988292384), xor(crc, step)),
               4294967295
           )) % 10 = 0 AS held_out
    FROM document_words
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(lower_words, '')) AS token FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       fsum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
