-- The links from each topic to each topic.
SELECT a.topic AS src_topic, b.topic AS dst_topic, count(*) AS n_links,
       count(*) / sum(count(*)) OVER (PARTITION BY a.topic) AS share
FROM link_edges JOIN page_topics a ON a.page_id = src JOIN page_topics b ON b.page_id = dst
WHERE a.topic IS NOT NULL AND b.topic IS NOT NULL GROUP BY a.topic, b.topic
