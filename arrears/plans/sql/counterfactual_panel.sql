SELECT month_start, account_id, borrower_id,
  CASE WHEN month_start >= DATE '2026-07-01' THEN 1 ELSE 0 END AS post_midyear_flag, targeted_flag,
  CASE WHEN targeted_flag = 1 AND coalesce(lag(targeted_flag) OVER w, 0) = 0 THEN 1 ELSE 0 END AS newly_targeted_flag,
  loan_type, dpd, dpd_bucket, risk_segment, outstanding_amount, state, city, borrower_conflict_flag,
  avg(CAST(successful_recovery AS DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_recovery,
  avg(payer_flag) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_payer_rate,
  avg(calls_total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_calls,
  targeted_days, campaigns_targeted, max_priority, recommended_voice_flag, recommended_whatsapp_flag, recommended_sms_flag,
  recommended_field_flag, calls_total, answered_outbound_calls, whatsapp_payment_clicks, successful_recovery, payer_flag,
  ptp_count, ptp_kept, complaint_count, severe_complaint_count, is_complete_month
FROM golden_account_month
WINDOW w AS (PARTITION BY account_id ORDER BY month_start, account_row_id)
