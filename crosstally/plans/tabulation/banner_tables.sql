SELECT breakdown, group_label, question, code, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY breakdown, group_label, question))::BIGINT AS base_n,
       100 * n / base_n AS pct
FROM earlier_codes UNPIVOT (group_label FOR breakdown IN (country, occupation, season, day_name))
GROUP BY breakdown, group_label, question, code
