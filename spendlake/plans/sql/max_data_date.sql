SELECT MAX(date) AS max_date FROM ad_facts
