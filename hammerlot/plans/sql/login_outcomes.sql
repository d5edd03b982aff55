SELECT attempt_id, message FROM {{audit_logins}}
