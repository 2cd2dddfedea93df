SELECT attack_type, user_agent, count(*) AS approx_events,
    sum(count(*)) OVER ()::BIGINT AS total_events
FROM typed_events WHERE attack_type IS NOT NULL AND user_agent IS NOT NULL
GROUP BY attack_type, user_agent QUALIFY 500 * approx_events >= total_events
