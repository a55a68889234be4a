SELECT tax_id, source_url,
    max(value) FILTER (label = 'Tên doanh nghiệp') AS company_name,
    max(value) FILTER (label = 'Địa chỉ') AS address,
    max(value) FILTER (label = 'Trạng thái') AS company_status,
    max(value) FILTER (label = 'Ngày cấp') AS issued_on,
    max(value) FILTER (label = 'Người đại diện') AS representative,
    max(value) FILTER (label = 'Điện thoại') AS phone,
    max(value) FILTER (label = 'Ngành chính') AS main_trade,
    max(value) FILTER (label = 'Loại hình') AS legal_form,
    max(value) FILTER (label = 'Vốn (tr. đồng)') AS capital
FROM company_fields
GROUP BY tax_id, source_url
