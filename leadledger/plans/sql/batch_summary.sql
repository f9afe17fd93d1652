-- Per landed pull: requested window and line counts (DuckDB).
WITH lines AS (
    SELECT DISTINCT raw_key, platform, account_id, run_id, landed_at, line_no, payload FROM ad_insights
), shaped AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(payload) THEN
                        CASE WHEN json_type(payload) = 'OBJECT'
                             THEN len(json_keys(payload)) = len(list_distinct(json_keys(payload))) END END,
                    false) AS is_obj
    FROM lines
), f AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.campaign_id') END AS t_campaign_id,
        CASE WHEN is_obj THEN json_type(payload, '$.campaign_name') END AS t_campaign_name,
        CASE WHEN is_obj THEN json_type(payload, '$.adset_id') END AS t_adset_id,
        CASE WHEN is_obj THEN json_type(payload, '$.adset_name') END AS t_adset_name,
        CASE WHEN is_obj THEN json_type(payload, '$.ad_id') END AS t_ad_id,
        CASE WHEN is_obj THEN json_type(payload, '$.ad_name') END AS t_ad_name,
        CASE WHEN is_obj THEN json_type(payload, '$.date_start') END AS t_date,
        CASE WHEN is_obj THEN json_type(payload, '$.spend') END AS t_spend,
        CASE WHEN is_obj THEN json_type(payload, '$.impressions') END AS t_impr,
        CASE WHEN is_obj THEN json_type(payload, '$.clicks') END AS t_clicks,
        CASE WHEN is_obj THEN json_type(payload, '$.actions') END AS t_actions,
        CASE WHEN is_obj THEN payload ->> '$.spend' END AS s_spend,
        CASE WHEN is_obj THEN payload ->> '$.impressions' END AS s_impr,
        CASE WHEN is_obj THEN payload ->> '$.clicks' END AS s_clicks,
        CASE WHEN is_obj THEN payload ->> '$.date_start' END AS s_date,
        CASE WHEN is_obj THEN payload ->> '$.actions' END AS s_actions
    FROM shaped
), v AS (
    SELECT *,
        CASE WHEN t_spend = 'VARCHAR' THEN CASE WHEN regexp_full_match(s_spend, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                                                THEN TRY_CAST(s_spend AS DECIMAL(38, 18)) END
             WHEN t_spend IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_spend AS DECIMAL(38, 18)) END AS spend_raw,
        CASE WHEN t_impr = 'VARCHAR' THEN CASE WHEN regexp_full_match(s_impr, '[+-]?[0-9]+') THEN TRY_CAST(s_impr AS BIGINT) END
             WHEN t_impr IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN TRY_CAST(trunc(TRY_CAST(s_impr AS DECIMAL(38, 18))) AS BIGINT) END AS impr_raw,
        CASE WHEN t_clicks = 'VARCHAR' THEN CASE WHEN regexp_full_match(s_clicks, '[+-]?[0-9]+') THEN TRY_CAST(s_clicks AS BIGINT) END
             WHEN t_clicks IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN TRY_CAST(trunc(TRY_CAST(s_clicks AS DECIMAL(38, 18))) AS BIGINT) END AS clicks_raw,
        CASE WHEN t_actions = 'ARRAY' THEN list_transform(
                 list_filter(CAST(json_extract(payload, '$.actions') AS JSON[]), lambda e: json_type(e) = 'OBJECT'),
                 lambda e: {'typ': e ->> '$.action_type',
                            'val': CASE WHEN json_type(e, '$.value') IS NULL THEN CAST(0 AS BIGINT)
                                        WHEN json_type(e, '$.value') = 'VARCHAR' THEN
                                             CASE WHEN regexp_full_match(e ->> '$.value', '[+-]?[0-9]+')
                                                  THEN TRY_CAST(e ->> '$.value' AS BIGINT) END
                                        WHEN json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                             THEN TRY_CAST(trunc(TRY_CAST(e ->> '$.value' AS DECIMAL(38, 18))) AS BIGINT)
                                   END}) END AS acts
    FROM f
), l AS (
    SELECT *,
        NOT coalesce(list_bool_or(list_transform(acts, lambda x: x.val IS NULL)), false) AS actions_ok,
        CASE WHEN t_actions = 'ARRAY' THEN coalesce(
                 list_filter(acts, lambda x: x.typ = 'offsite_conversion.fb_pixel_lead')[-1].val,
                 list_filter(acts, lambda x: x.typ = 'lead')[-1].val,
                 list_filter(acts, lambda x: x.typ = 'onsite_web_lead')[-1].val, 0)
             WHEN t_actions = 'VARCHAR' THEN coalesce(CASE WHEN regexp_full_match(s_actions, '[+-]?[0-9]+')
                                                          THEN TRY_CAST(s_actions AS BIGINT) END, 0)
             WHEN t_actions IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN coalesce(TRY_CAST(trunc(TRY_CAST(s_actions AS DECIMAL(38, 18))) AS BIGINT), 0)
             ELSE 0 END AS leads_raw
    FROM v
), ok AS (
    SELECT *,
        is_obj AND coalesce(t_campaign_id = 'VARCHAR', false) AS ok_campaign_id,
        is_obj AND coalesce(t_campaign_name = 'VARCHAR', false) AS ok_campaign_name,
        is_obj AND coalesce(t_adset_id = 'VARCHAR', false) AS ok_adset_id,
        is_obj AND coalesce(t_adset_name = 'VARCHAR', false) AS ok_adset_name,
        is_obj AND coalesce(t_ad_id = 'VARCHAR', false) AS ok_ad_id,
        is_obj AND coalesce(t_ad_name = 'VARCHAR', false) AS ok_ad_name,
        is_obj AND coalesce(t_date = 'VARCHAR' AND regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND TRY_CAST(s_date AS DATE) IS NOT NULL, false) AS ok_date,
        is_obj AND coalesce(spend_raw >= 0 AND round(spend_raw, 4) < 100000000, false) AS ok_spend,
        is_obj AND coalesce(impr_raw >= 0, false) AS ok_impr,
        is_obj AND coalesce(clicks_raw >= 0, false) AS ok_clicks,
        is_obj AND actions_ok AS ok_actions,
        is_obj AND actions_ok AND coalesce(leads_raw >= 0 AND leads_raw <= 2147483647, false) AS ok_leads
    FROM l
), validated AS (
    SELECT raw_key, line_no, run_id, platform, landed_at,
        CASE WHEN ok_campaign_id THEN payload ->> '$.campaign_id' END AS campaign_id,
        CASE WHEN ok_campaign_name THEN payload ->> '$.campaign_name' END AS campaign_name,
        CASE WHEN ok_adset_id THEN payload ->> '$.adset_id' END AS ad_set_id,
        CASE WHEN ok_adset_name THEN payload ->> '$.adset_name' END AS ad_set_name,
        CASE WHEN ok_ad_id THEN payload ->> '$.ad_id' END AS ad_id,
        CASE WHEN ok_ad_name THEN payload ->> '$.ad_name' END AS ad_name,
        CASE WHEN ok_date THEN CAST(s_date AS DATE) END AS date,
        CASE WHEN ok_spend THEN CAST(round(spend_raw, 4) AS DECIMAL(12, 4)) END AS spend,
        CASE WHEN ok_impr THEN impr_raw END AS impressions,
        CASE WHEN ok_clicks THEN clicks_raw END AS clicks,
        CASE WHEN ok_leads THEN CAST(leads_raw AS INTEGER) END AS leads,
        CASE WHEN NOT is_obj THEN ['malformed']
             ELSE list_sort(list_filter([
                CASE WHEN NOT ok_actions THEN 'actions' END,
                CASE WHEN NOT ok_ad_id THEN 'ad_id' END,
                CASE WHEN NOT ok_ad_name THEN 'ad_name' END,
                CASE WHEN NOT ok_adset_id THEN 'adset_id' END,
                CASE WHEN NOT ok_adset_name THEN 'adset_name' END,
                CASE WHEN NOT ok_campaign_id THEN 'campaign_id' END,
                CASE WHEN NOT ok_campaign_name THEN 'campaign_name' END,
                CASE WHEN NOT ok_clicks THEN 'clicks' END,
                CASE WHEN NOT ok_date THEN 'date_start' END,
                CASE WHEN NOT ok_impr THEN 'impressions' END,
                CASE WHEN actions_ok AND NOT ok_leads THEN 'leads' END,
                CASE WHEN NOT ok_spend THEN 'spend' END], lambda x: x IS NOT NULL)) END AS errors
    FROM ok
)
, batches AS (
    SELECT raw_key, any_value(run_id) AS run_id, any_value(platform) AS platform, any_value(landed_at) AS landed_at,
           count(*) AS lines,
           count(*) FILTER (WHERE len(errors) > 0) AS invalid_lines,
           count(*) FILTER (WHERE len(errors) = 0 AND clicks > impressions AND impressions > 0) AS clicks_over_impressions
    FROM validated GROUP BY raw_key
), staged AS (
    SELECT v.campaign_id, v.campaign_name, coalesce(v.ad_set_id, 'unknown') AS ad_set_id,
           coalesce(v.ad_id, 'unknown') AS ad_id, v.date, v.platform,
           CASE WHEN round(v.spend, 2) > 0 THEN CAST(round(v.spend, 2) AS DECIMAL(12, 2)) ELSE CAST(0 AS DECIMAL(12, 2)) END AS spend,
           CASE WHEN v.impressions > 0 THEN v.impressions ELSE 0 END AS impressions,
           CASE WHEN v.clicks > 0 THEN v.clicks ELSE 0 END AS clicks,
           CASE WHEN v.leads > 0 THEN v.leads ELSE 0 END AS leads,
           v.landed_at AS loaded_at, v.raw_key
    FROM validated v JOIN batches b USING (raw_key)
    WHERE b.invalid_lines = 0 AND b.clicks_over_impressions = 0
)
, d AS (
    SELECT raw_key, TRY_CAST(regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 1) || '-' ||
                   regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 2) || '-' ||
                   regexp_extract(raw_key, 'year=(\d{4})/month=(\d{2})/day=(\d{2})', 3) AS DATE) AS run_date
    FROM batches
)
SELECT b.raw_key, b.run_id, b.platform, CAST(d.run_date - INTERVAL 7 DAY AS DATE) AS start_date, d.run_date AS end_date,
       b.lines AS rows_extracted, b.lines - b.invalid_lines AS rows_validated
FROM batches b JOIN d USING (raw_key)
