-- Up to five folders per mailbox: preferred folders in list order, then the rest by name, skipping sent and the like.
WITH f AS (
  SELECT mailbox_email, folder, count(*) AS messages FROM raw_messages GROUP BY mailbox_email, folder
), ranked AS (
  SELECT *, list_position(['inbox', 'spam', 'junk', 'bulk mail', 'promotions', 'bulk', 'junk e-mail'], lower(folder)) AS pref
  FROM f
  WHERE list_position(['inbox', 'spam', 'junk', 'bulk mail', 'promotions', 'bulk', 'junk e-mail'], lower(folder)) IS NOT NULL
     OR lower(folder) NOT IN ('drafts', 'sent', 'trash', 'deleted', 'outbox', 'archive')
)
SELECT mailbox_email, folder, CAST(rank AS INTEGER) AS rank, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY mailbox_email ORDER BY pref IS NULL, pref, folder) AS rank FROM ranked
) WHERE rank <= 5
