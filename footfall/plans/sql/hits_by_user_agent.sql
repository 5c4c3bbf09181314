-- uses: hits
SELECT http_user_agent, count(*) AS hits FROM hits GROUP BY ALL
