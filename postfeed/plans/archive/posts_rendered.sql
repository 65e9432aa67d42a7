SELECT id, received_at,
       array_to_string([coalesce(part, 'null')
                        FOR part IN list_concat([hour, topic, auteur, message], stickers)], chr(10))
           AS plain,
       concat_ws(chr(10),
           'Topic: ' || coalesce(topic, 'None'),
           'Pseudo: ' || coalesce(auteur, 'None'),
           coalesce(message, 'None'),
           if(stickers IS NULL, 'None', concat('[', array_to_string(
               [coalesce('''' || entry || '''', 'None') FOR entry IN stickers], ', '), ']')),
           coalesce(hour, 'None')) AS labelled,
       coalesce(array_to_string([coalesce(entry, 'null') || ' ' FOR entry IN stickers], ''), '')
           AS sticker_text
FROM forum_posts
