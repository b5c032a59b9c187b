SELECT DISTINCT * FROM app_logs
