SELECT id AS patronid,
       CASE WHEN barred THEN 'barred' WHEN deleted THEN 'deleted' WHEN active THEN 'active' ELSE 'inactive' END
           AS patron_status
FROM patron
