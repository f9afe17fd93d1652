-- CRM leads with normalised name, phone, email and UTM values (DuckDB).
WITH base AS (
    SELECT *,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS mail,
           string_split(regexp_extract(split_part(landing_url, '#', 1), '\?(.*)$', 1), '&') AS params
    FROM crm_leads
), picked AS (
    SELECT *,
           CASE WHEN length(digits) = 11 AND digits LIKE '84%' THEN '0' || substr(digits, 3) ELSE digits END AS local,
           list_filter(params, lambda p: lower(split_part(p, '=', 1)) = 'utm_campaign')[1] AS p_campaign,
           list_filter(params, lambda p: lower(split_part(p, '=', 1)) = 'utm_content')[1] AS p_content
    FROM base
), decoded AS (
    SELECT *,
           regexp_replace(url_decode(replace(CASE WHEN strpos(p_campaign, '=') > 0
                THEN substr(p_campaign, strpos(p_campaign, '=') + 1) END, '+', '%2B')),
                '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v_campaign,
           regexp_replace(url_decode(replace(CASE WHEN strpos(p_content, '=') > 0
                THEN substr(p_content, strpos(p_content, '=') + 1) END, '+', '%2B')),
                '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS v_content
    FROM picked
)
SELECT lead_id, created_at,
       regexp_replace(regexp_replace(nfc_normalize(full_name), '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS full_name,
       CASE WHEN regexp_full_match(local, '0[0-9]{9}') THEN local END AS phone_norm,
       CASE WHEN strpos(mail, '@') > 0 THEN mail END AS email_norm,
       fb_lead_id,
       nullif(v_campaign, '') AS utm_campaign,
       nullif(v_content, '') AS utm_content,
       counselor_id
FROM decoded
