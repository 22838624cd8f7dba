SELECT disk_id, sum(ram_size)::BIGINT AS total_ram
FROM attachments JOIN rams USING (ram_id) GROUP BY disk_id
