SELECT code, CASE code WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS channel,
       count(*) AS registrations, CAST(length(code) AS INTEGER) AS code_length
FROM regs GROUP BY code
