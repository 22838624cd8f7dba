SELECT DISTINCT r.seq AS read_seq, d.seq AS delete_seq, file_id,
       epoch_us(r.requested_at) - epoch_us(d.requested_at) AS delay_micros
FROM read_requests r JOIN change_requests d USING (file_id)
WHERE r.kind = 'get_file' AND d.kind = 'delete_file' AND delay_micros BETWEEN 0 AND 600000000
