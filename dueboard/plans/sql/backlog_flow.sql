SELECT mailbox_id, as_of, previous_as_of, count(*) FILTER (old.level3) AS opening,
       count(*) FILTER (new.level3 AND old IS NULL) AS arrived,
       count(*) FILTER (new.level3 AND NOT old.level3) AS moved_in,
       count(*) FILTER (old.level3 AND new IS NULL) AS cleared,
       count(*) FILTER (old.level3 AND NOT new.level3) AS moved_out,
       count(*) FILTER (new.level3) AS closing
FROM ${shared/steps}
GROUP BY mailbox_id, as_of, previous_as_of
