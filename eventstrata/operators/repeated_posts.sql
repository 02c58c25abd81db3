SELECT body, count(*) AS copies, min(post_seq) AS first_seq, max(post_seq) AS last_seq,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span_seconds
FROM intake_posts GROUP BY 1 HAVING count(*) >= 2
