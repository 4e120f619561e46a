-- Distinct cleaned keywords per request that a keyword plan accepts.
WITH c AS (SELECT request_id, regexp_replace(regexp_replace(regexp_replace(CASE WHEN coalesce(language_id, '1000') = '1001' THEN regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F\xC4\xE4\xD6\xF6\xDC\xFC\xDF]+', ' ', 'g') ELSE regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F]+', ' ', 'g') END, '[!¡⁄@%^()={}:;,.+\-–—_±~“"#<>?/|*¶•ªº&\[\]\\]+', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g'), '^ +| +$', '', 'g') AS cleaned FROM keyword_requests)
SELECT DISTINCT request_id, cleaned FROM c
WHERE length(cleaned) BETWEEN 1 AND 70 AND (CASE WHEN cleaned = '' THEN 0 ELSE len(string_split(cleaned, ' ')) END) <= 10
