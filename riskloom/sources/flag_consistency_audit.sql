-- Stored rows whose flag disagrees with the 0.3 rule (NaN should give 0).
SELECT trans_num, inserted_at, fraud_probability, fraud_prediction FROM txn_predictions
WHERE fraud_prediction <> CASE WHEN NOT isnan(fraud_probability) AND fraud_probability >= 0.3 THEN 1 ELSE 0 END
