-- Plain means over each top tag's experts.
-- uses: top_tags_report, tag_experts_report
SELECT _Tags, count(_Id) AS expert_count,
       avg(total_accepted_answers) AS avg_total_accepted_answers,
       avg(average_compound) AS avg_average_compound,
       avg(average_negative) AS avg_average_negative,
       avg(average_neutral) AS avg_average_neutral,
       avg(average_positive) AS avg_average_positive,
       avg(UpVotesToDownVotes) AS avg_UpVotesToDownVotes
FROM top_tags_report
LEFT JOIN tag_experts_report USING (_Tags)
GROUP BY _Tags
