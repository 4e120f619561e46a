-- Distinct requested keywords and languages with the cleaned keyword.
WITH v AS (SELECT DISTINCT keyword, language_id FROM keyword_requests)
SELECT keyword, language_id, regexp_replace(regexp_replace(regexp_replace(CASE WHEN coalesce(language_id, '1000') = '1001' THEN regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F\xC4\xE4\xD6\xF6\xDC\xFC\xDF]+', ' ', 'g') ELSE regexp_replace(regexp_replace(lower(keyword), '[`‘’]+', '''', 'g'), '[^\x00-\x7F]+', ' ', 'g') END, '[!¡⁄@%^()={}:;,.+\-–—_±~“"#<>?/|*¶•ªº&\[\]\\]+', ' ', 'g'), '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g'), '^ +| +$', '', 'g') AS cleaned FROM v
