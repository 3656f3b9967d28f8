-- Request URL of every distinct valid zone poll.
WITH b AS (SELECT * FROM ({zone_boxes}) WHERE is_valid),
p AS (SELECT DISTINCT zone, polled_at FROM responses)
SELECT p.zone, p.polled_at,
  'https://api.tomtom.com/traffic/services/5/incidentDetails?bbox=' || regexp_replace(b.bbox, '\s', '', 'g')
  || '&fields={incidents{type,geometry{type,coordinates},properties{id,iconCategory,magnitudeOfDelay,startTime,endTime,from,to,length,delay,timeValidity}}}'
  || '&language=fr-FR&t=' || epoch(p.polled_at)::BIGINT
  || '&categoryFilter=0,1,2,3,4,5,6,7,8,9,10,11,14&timeValidityFilter=present,future' AS url
FROM p JOIN b ON p.zone = b.zone
