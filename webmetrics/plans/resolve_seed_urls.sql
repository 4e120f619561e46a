-- Keyword-idea seeds resolved to an absolute URL and a seed kind.
WITH r AS (
  SELECT request_id,
         CASE WHEN url IS NULL THEN NULL WHEN url IN ('', '/') THEN site_url
              WHEN starts_with(url, 'http://') OR starts_with(url, 'https://') THEN url
              ELSE site_url || regexp_replace(url, '^/', '') END AS resolved_url,
         CAST(coalesce(len(phrases), 0) AS INTEGER) AS n_phrases, coalesce(len(phrases), 0) > 0 AS p
  FROM keyword_seeds
)
SELECT request_id, resolved_url,
       CASE WHEN resolved_url IS NOT NULL AND p THEN 'url_and_phrases' WHEN resolved_url IS NOT NULL THEN 'url'
            WHEN p THEN 'phrases' ELSE 'invalid' END AS kind, n_phrases
FROM r
