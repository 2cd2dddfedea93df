SELECT attack_type,
    row_number() OVER (PARTITION BY attack_type ORDER BY count(*) DESC, family)::INT AS rank,
    family, count(*) AS num_of_events, count(DISTINCT user_agent) AS num_agents
FROM (SELECT *, regexp_replace(user_agent, '[0-9]+', '#', 'g') AS family FROM typed_events)
WHERE attack_type IS NOT NULL AND user_agent IS NOT NULL
GROUP BY attack_type, family QUALIFY rank <= 10
