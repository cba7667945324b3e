, p AS (SELECT DISTINCT id_social, produto, data, avaliacao FROM social_silver
           WHERE produto IS NOT NULL AND data IS NOT NULL AND avaliacao IS NOT NULL),
m AS (SELECT produto, avg(avaliacao) AS m, stddev_pop(avaliacao) AS s FROM p GROUP BY produto),
d AS (SELECT produto, data, count(*) AS posts, avg(avaliacao) AS day_mean FROM p GROUP BY produto, data)
SELECT d.produto, d.data, d.posts, d.day_mean, (d.day_mean - m.m) / (m.s / sqrt(d.posts)) AS z
FROM d JOIN m USING (produto)
WHERE d.posts >= 5 AND m.s > 0 AND abs((d.day_mean - m.m) / (m.s / sqrt(d.posts))) > 3
