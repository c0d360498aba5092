SELECT *
FROM ${application_light}
LEFT JOIN ${bureau_light} USING (sk_id_curr)
LEFT JOIN ${previous_light} USING (sk_id_curr)
LEFT JOIN ${pos_light} USING (sk_id_curr)
LEFT JOIN ${installments_light} USING (sk_id_curr)
LEFT JOIN ${credit_card_light} USING (sk_id_curr)
